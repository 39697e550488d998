-- with distinct_requests
-- with decision_rule_trace
SELECT r.rule_id, r.full_table_name, r.rule_type, count(t.request_id) AS hits,
       count(*) FILTER (precedence = 1) AS wins, max(requested_at) AS last_hit_at
FROM deployed_rules r
LEFT JOIN decision_rule_trace t USING (rule_id)
LEFT JOIN distinct_requests USING (request_id)
WHERE r.rule_type IN ('permitted_use', 'prohibited_use', 'ai_governance', 'transfer')
GROUP BY ALL
