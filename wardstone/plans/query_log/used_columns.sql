-- with named_tables
-- with cleaned_statements
-- with statement_tokens
WITH names AS (
    SELECT request_id, string_split(token, '.')[-1] AS column_name, bool_or(clause = 'SELECT') AS listed
    FROM statement_tokens GROUP BY ALL
)
SELECT t.request_id, c.*,
       n.request_id IS NOT NULL AS is_mentioned,
       coalesce(n.listed, false)
           OR regexp_matches(code, '(?i)((^|[^A-Za-z0-9_.])(SELECT|DISTINCT)|[,.])\s*\*') AS is_selected,
       c.masking_type IS NOT NULL AND list_contains(c.exempt_roles, a.role) IS NOT TRUE AS is_masked
FROM named_tables t
JOIN cleaned_statements s ON s.request_id = t.request_id
JOIN asked a ON a.request_id = t.request_id
JOIN column_details c ON c.full_table_name = t.full_table_name
LEFT JOIN names n ON n.request_id = t.request_id AND n.column_name = c.column_name
WHERE is_mentioned OR is_selected
