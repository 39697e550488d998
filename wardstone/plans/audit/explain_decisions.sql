-- with distinct_requests
-- with reply_fields
-- with normalize_responses
WITH known AS (
    SELECT unnest([txt['$.data.decision_id'], txt['$.data.validation_id']]) AS evidence_id, log_id, logged_at,
           coalesce(str['$.data.tables_accessed[0]'], str['$.data.table_name']) AS table_name
    FROM reply_fields
)
SELECT a.request_id, a.evidence_id, CASE WHEN k.log_id IS NULL THEN 'error' ELSE 'ok' END AS status,
       k.log_id, n.decision, k.table_name, n.reason_codes, n.rationale
FROM distinct_requests a
LEFT JOIN known k ON k.evidence_id = a.evidence_id
LEFT JOIN normalize_responses n ON n.log_id = k.log_id
WHERE a.kind = 'explain'
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY k.logged_at DESC, k.log_id DESC) = 1
