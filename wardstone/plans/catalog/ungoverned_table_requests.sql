-- with logged_asks
SELECT tbl AS table_name, count(*) AS requests, count(DISTINCT nullif(role, '')) AS roles,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM logged_asks
WHERE tbl <> '' AND tbl NOT IN (SELECT full_table_name FROM governed_tables)
GROUP BY tbl
