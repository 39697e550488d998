WITH sorted AS (
    SELECT full_table_name, rule_id, CASE
        WHEN rule_type IN ('permitted_use', 'prohibited_use', 'ai_governance') THEN 'usage'
        WHEN rule_type IN ('column_masking', 'row_access', 'ai_restriction', 'export_review') THEN 'validation'
        WHEN rule_type = 'transfer' THEN 'transfer' END AS family
    FROM deployed_rules
)
SELECT full_table_name,
       coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (family = 'usage'), '') AS usage_rules,
       coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (family = 'validation'), '') AS validation_rules,
       coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (family = 'transfer'), '') AS transfer_rules,
       count(family) AS rule_count
FROM governed_tables LEFT JOIN sorted USING (full_table_name)
GROUP BY full_table_name
