WITH policies AS (
    SELECT full_table_name, count(DISTINCT policy_id) AS total,
           count(DISTINCT policy_id) FILTER (enforcement_mode = 'enforce') AS enforcing,
           count(DISTINCT policy_id) FILTER (enforcement_mode = 'advisory') AS advising
    FROM deployed_rules GROUP BY full_table_name
)
SELECT full_table_name, sensitivity, enforcement_mode, has_pii, pii_column_count,
       coalesce(total, 0) AS policy_count, coalesce(enforcing, 0) AS enforceable_count,
       coalesce(advising, 0) AS advisory_count,
       coalesce(array_to_string(list_sort(list_distinct(compliance_frameworks)), ','), '') AS control_tags,
       owner, steward, domain, purpose, retention_period, retention_trigger, retention_action
FROM governed_tables LEFT JOIN policies USING (full_table_name)
