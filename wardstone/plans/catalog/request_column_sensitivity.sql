-- with logged_asks
WITH named AS (
    SELECT request_id, tbl, role, name, min(place) AS first_place
    FROM (SELECT *, unnest(cols) AS name, generate_subscripts(cols, 1) AS place FROM logged_asks)
    WHERE kind = 'authorization' AND name <> ''
    GROUP BY ALL
)
SELECT request_id, name AS column_name, tbl AS table_name,
       row_number() OVER (PARTITION BY request_id ORDER BY first_place)::INTEGER AS column_no,
       c.column_name IS NOT NULL AS is_catalogued,
       coalesce(is_pii, false) AS is_pii,
       coalesce(effective_sensitivity, 'internal') AS effective_sensitivity,
       masking_type,
       masking_type IS NOT NULL AND list_contains(exempt_roles, role) IS NOT TRUE AS is_masked
FROM named LEFT JOIN column_details c ON c.full_table_name = tbl AND c.column_name = name
