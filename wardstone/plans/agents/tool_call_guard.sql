-- with authorizations
SELECT request_id, tool_name, decision, reason_codes,
       CASE decision WHEN 'ALLOW' THEN 'execute' WHEN 'CONDITIONAL' THEN 'defer_for_controls'
            ELSE 'block' END AS outcome,
       new_evidence_id AS evidence_id, next_step
FROM authorizations
WHERE tool_name IS NOT NULL
