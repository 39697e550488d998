-- with reply_fields
WITH stored AS (
    SELECT 'governed_tables' AS store_name, full_table_name AS name FROM governed_tables
    UNION ALL SELECT 'column_details', full_table_name FROM column_details
    UNION ALL SELECT 'deployed_rules', full_table_name FROM deployed_rules
    UNION ALL SELECT 'recorded_responses', str['$.data.table_name']
              FROM recorded_responses LEFT JOIN reply_fields USING (log_id)
)
SELECT stores.store_name, count(stored.store_name) AS rows_before,
       count(*) FILTER (name IN ('HUB.MAIN.CUSTOMERS', 'HUB.MAIN.PRODUCT_USAGE_EVENTS',
                                 'HUB.MAIN.SUPPORT_TICKETS', 'HUB.MAIN.CUSTOMER_EXPORTS')) AS rows_removed,
       rows_before - rows_removed AS rows_after
FROM unnest(['governed_tables', 'column_details', 'deployed_rules', 'recorded_responses']) stores(store_name)
LEFT JOIN stored ON stored.store_name = stores.store_name
GROUP BY stores.store_name
