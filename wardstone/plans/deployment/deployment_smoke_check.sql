-- with asks: probe_requests
-- with decided_both_ways
SELECT 'inside' AS check_name, count(*) AS table_count, NULL::VARCHAR AS decision
FROM governed_tables WHERE starts_with(full_table_name, 'HUB.')
UNION ALL SELECT 'outside', count(*), NULL FROM governed_tables WHERE NOT starts_with(full_table_name, 'HUB.')
UNION ALL SELECT 'discovered', count(*), NULL FROM governed_tables WHERE database_name = 'HUB' AND schema_name = 'MAIN'
UNION ALL SELECT request_id, NULL, decision FROM decided_both_ways WHERE by_sql = (sql_text IS NOT NULL)
