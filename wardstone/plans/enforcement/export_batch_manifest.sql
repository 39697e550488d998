-- with export_outcomes
SELECT export_batch_id, upper(destination_system) AS destination_system,
       upper(destination_jurisdiction) AS destination_jurisdiction,
       upper(consumer_jurisdiction) AS consumer_jurisdiction, outcome, anonymized,
       count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM export_outcomes
GROUP BY 1, 2, 3, 4, 5, 6
