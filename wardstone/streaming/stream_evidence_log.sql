-- with reply_fields
SELECT gate_evidence_id AS evidence_id, log_id, logged_at, tool_name, decision,
       count(*) OVER (PARTITION BY gate_evidence_id) AS times_logged
FROM reply_fields
WHERE gate_evidence_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gate_evidence_id ORDER BY logged_at DESC, log_id DESC) = 1
