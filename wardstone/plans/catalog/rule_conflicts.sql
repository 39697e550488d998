-- with typed_rules
WITH uses AS (
    SELECT full_table_name, rule_id, enforced, 'use' AS subject_type, unnest(list_distinct(uses)) AS subject,
           rule_type = 'prohibited_use' AS forbids
    FROM typed_rules WHERE rule_type IN ('permitted_use', 'prohibited_use')
), routes AS (
    SELECT full_table_name, rule_id, enforced, 'route',
           unnest(list_distinct(flatten(flatten(
               [[[s || '|' || t || '|' || f FOR f IN from_places] FOR t IN to_places] FOR s IN to_systems])))),
           effect = 'deny'
    FROM typed_rules WHERE rule_type = 'transfer' AND effect IN ('deny', 'conditional') AND covers_export
)
SELECT full_table_name, subject_type, subject,
       count(*) FILTER (NOT forbids) AS granting_rules,
       count(*) FILTER (forbids) AS forbidding_rules,
       min(rule_id) FILTER (NOT forbids) AS first_granting_rule,
       min(rule_id) FILTER (forbids) AS first_forbidding_rule,
       bool_or(forbids AND enforced) AS is_denied
FROM (FROM uses UNION ALL FROM routes)
GROUP BY ALL
HAVING granting_rules > 0 AND forbidding_rules > 0
