-- with asked: authorizations
-- with rules: rules_all_enforced
-- with use_decisions
SELECT a.request_id, a.tbl AS table_name, a.decision, a.reason_codes,
       e.decision AS enforced_decision, e.reason_codes AS enforced_reason_codes
FROM asked a JOIN use_decisions e USING (request_id)
WHERE a.reason_codes <> e.reason_codes
