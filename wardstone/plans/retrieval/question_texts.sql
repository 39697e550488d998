SELECT DISTINCT coalesce(question, '') AS search_id, search_id AS text
FROM access_requests
WHERE kind = 'question'
