-- with logged_asks
-- with typed_rules
WITH listed AS (
    SELECT full_table_name, unnest(uses) AS use_name, enforced OR rule_type = 'permitted_use' AS covers
    FROM typed_rules WHERE rule_type IN ('permitted_use', 'prohibited_use')
), gaps AS (
    SELECT full_table_name, unnest((SELECT list(DISTINCT use_name) FROM listed)) AS use_name FROM governed_tables
    EXCEPT
    SELECT full_table_name, use_name FROM listed WHERE covers
)
SELECT g.full_table_name, g.use_name, count(a.request_id) AS requests
FROM gaps g
LEFT JOIN (FROM logged_asks WHERE kind = 'authorization') a
    ON a.tbl = g.full_table_name AND a.purpose_asked = g.use_name
GROUP BY ALL
