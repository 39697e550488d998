-- with distinct_requests
-- with ingestion_gate
WITH candidates AS (
    SELECT g.* FROM ingestion_gate g JOIN distinct_requests r USING (request_id)
    QUALIFY row_number() OVER (PARTITION BY g.asset ORDER BY r.requested_at DESC, g.request_id DESC) = 1
)
SELECT doc_id, source, request_id, coalesce(c.gate, 'do_not_index') AS gate,
       coalesce(reason_codes, 'NO_CANDIDATE') AS reason_codes,
       CASE WHEN c.gate = 'index' THEN text END AS index_text
FROM documents LEFT JOIN candidates c ON asset = source
