-- with authorizations
WITH requested AS (
    SELECT a.request_id, count(*) FILTER (c.is_pii) AS personal,
           string_agg(c.column_name, ',' ORDER BY c.column_name) FILTER (
               c.masking_type IS NOT NULL AND list_contains(c.exempt_roles, a.role) IS NOT TRUE) AS masked
    FROM authorizations a JOIN column_details c ON c.full_table_name = a.tbl
    WHERE len(a.cols) = 0 OR list_contains(a.cols, c.column_name)
    GROUP BY a.request_id
)
SELECT a.request_id, a.tbl AS table_name,
       CASE WHEN g.full_table_name IS NULL THEN 'error' ELSE 'ok' END AS status,
       g.sensitivity, g.owner, g.steward, g.retention_period,
       CASE WHEN status = 'ok' THEN coalesce(personal, 0) END AS pii_columns,
       CASE WHEN status = 'ok' THEN coalesce(masked, '') END AS masked_columns,
       a.decision, a.reason_codes
FROM authorizations a
LEFT JOIN requested USING (request_id)
LEFT JOIN governed_tables g ON g.full_table_name = a.tbl
