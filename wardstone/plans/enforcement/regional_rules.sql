-- with typed_rules
SELECT full_table_name, bool_or(enforced) AS drops_foreign
FROM typed_rules
WHERE rule_type = 'row_access' AND (doc -> '$.filter')::VARCHAR = '"REGION"'
GROUP BY full_table_name
