-- The request log without retries.
SELECT DISTINCT * FROM access_requests
