-- with asked: logged_queries
-- with used_columns
SELECT c.full_table_name, c.column_name, count(u.request_id) AS queries,
       count(*) FILTER (NOT is_mentioned) AS star_only_queries,
       count(*) FILTER (is_masked) AS masked_queries,
       count(DISTINCT nullif(role, '')) AS roles,
       max(requested_at) AS last_selected_at
FROM column_details c
LEFT JOIN (FROM used_columns WHERE is_selected) u USING (full_table_name, column_name)
LEFT JOIN asked USING (request_id)
WHERE c.is_pii AND c.full_table_name IN (SELECT full_table_name FROM governed_tables)
GROUP BY c.full_table_name, c.column_name
