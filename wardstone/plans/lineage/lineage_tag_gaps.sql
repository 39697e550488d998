-- with lineage_closure
SELECT g.full_table_name, control_tag, first(upstream ORDER BY hops, upstream) AS origin_table, min(hops) AS hops
FROM (SELECT full_table_name AS upstream, unnest(compliance_frameworks) AS control_tag FROM governed_tables)
JOIN lineage_closure USING (upstream)
JOIN governed_tables g ON g.full_table_name = downstream
WHERE control_tag IS NOT NULL AND list_contains(g.compliance_frameworks, control_tag) IS NOT TRUE
GROUP BY g.full_table_name, control_tag
