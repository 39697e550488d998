-- with typed_rules
-- with last_reviews
WITH matched AS (
    SELECT e.*, (
        SELECT list({'effect': effect, 'approval': requires_approval, 'anonymization': requires_anonymization})
        FROM typed_rules
        WHERE full_table_name = 'HUB.MAIN.CUSTOMER_EXPORTS' AND rule_type = 'transfer' AND enforced AND covers_export
          AND list_contains(to_systems, lower(e.destination_system))
          AND list_contains(to_places, lower(e.destination_jurisdiction))
          AND list_contains(from_places, lower(e.consumer_jurisdiction))
    ) AS hits
    FROM customer_exports e
), conditioned AS (
    SELECT *, [h FOR h IN coalesce(hits, []) IF h.effect = 'conditional'] AS terms FROM matched
)
SELECT c.*, CASE
           WHEN coalesce(destination_system, '') = '' OR coalesce(destination_jurisdiction, '') = ''
                OR coalesce(consumer_jurisdiction, '') = '' THEN 'needs_context'
           WHEN len([h FOR h IN hits IF h.effect = 'deny']) > 0 THEN 'denied'
           WHEN (len(terms) = 0 OR len([t FOR t IN terms IF t.approval]) > 0)
                AND verdict IS DISTINCT FROM 'approve' THEN 'held'
           ELSE 'released' END AS outcome,
       outcome = 'released' AND (len(terms) = 0 OR len([t FOR t IN terms IF t.anonymization]) > 0) AS anonymized
FROM conditioned c LEFT JOIN last_reviews ON request_id = export_batch_id
