-- with asked: logged_asks
-- with rules: typed_rules
-- with applying_rules
SELECT r.request_id, r.rule_id, r.effect, r.enforced AS is_enforced, r.weight,
       row_number() OVER (
           PARTITION BY r.request_id
           ORDER BY r.enforced DESC, r.effect DESC, r.weight DESC NULLS LAST, r.rule_id
       )::INTEGER AS precedence,
       i.title AS instruction_title
FROM applying_rules r
JOIN asked a ON a.request_id = r.request_id AND a.kind = 'authorization'
LEFT JOIN (FROM deployed_rules WHERE rule_type = 'instruction') i ON i.rule_id = r.instruction_id
