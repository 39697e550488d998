-- with typed_rules
WITH demanded AS (
    SELECT DISTINCT rule_id, full_table_name, enforcement_mode, upper(trim(name ->> '$', E' \t\r\n')) AS column_name
    FROM (SELECT *, unnest(json_extract(doc, '$.columns[*]')) AS name FROM typed_rules)
    WHERE rule_type = 'column_masking' AND json_type(name) = 'VARCHAR'
)
SELECT rule_id, d.full_table_name, d.column_name, enforcement_mode,
       CASE WHEN c.column_name IS NULL THEN 'not_catalogued' ELSE 'not_masked' END AS problem
FROM demanded d LEFT JOIN column_details c USING (full_table_name, column_name)
WHERE d.column_name <> '' AND c.masking_type IS NULL
