-- The review that counts for each request.
SELECT *, lower(trim(decision, E' \t\r\n')) AS verdict
FROM reviews
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reviewed_at DESC, review_id DESC) = 1
