-- with asked: authorizations
-- with rules: typed_rules
-- with applying_rules
SELECT a.request_id, a.decision,
       count(r.rule_id) AS matched_rules,
       first(r.rule_id ORDER BY r.effect DESC, r.weight DESC NULLS LAST, r.rule_id) AS rule_id,
       CASE WHEN a.reason_codes = 'TRANSFER_CONDITIONAL' THEN concat_ws(' ',
           CASE WHEN bool_or(r.requires_approval) THEN 'Approval required.' END,
           CASE WHEN bool_or(r.requires_anonymization) THEN 'Anonymization required before transfer.' END)
           ELSE '' END AS conditions,
       CASE a.decision WHEN 'DENY' THEN 'block' WHEN 'CONDITIONAL' THEN 'proceed_with_controls'
            WHEN 'ALLOW' THEN 'proceed' ELSE 'ask_for_more_context' END AS action_type
FROM asked a
LEFT JOIN (FROM applying_rules WHERE rule_type = 'transfer' AND enforced) r USING (request_id)
WHERE a.op = 'export'
GROUP BY a.request_id, a.decision, a.reason_codes
