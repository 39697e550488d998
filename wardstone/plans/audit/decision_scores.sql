-- with logged_asks
-- with decision_rule_trace
SELECT a.request_id,
       (SELECT count(*) FROM deployed_rules d WHERE d.full_table_name = a.tbl
          AND d.rule_type IN ('permitted_use', 'prohibited_use', 'ai_governance', 'transfer')) AS rules_evaluated,
       count(t.rule_id) AS rules_matched,
       coalesce(max(weight) FILTER (effect = 'allow'), 0)::DECIMAL(4, 2) AS allow_score,
       coalesce(max(weight) FILTER (effect = 'conditional'), 0)::DECIMAL(4, 2) AS conditional_score,
       coalesce(max(weight) FILTER (effect = 'deny'), 0)::DECIMAL(4, 2) AS deny_score
FROM logged_asks a LEFT JOIN decision_rule_trace t USING (request_id)
WHERE a.kind = 'authorization'
GROUP BY a.request_id, a.tbl
