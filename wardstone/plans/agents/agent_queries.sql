-- Submitted statements, with the agent's role where none is given.
SELECT DISTINCT * REPLACE (coalesce(actor_role, 'DATA_ANALYST') AS actor_role)
FROM access_requests
WHERE kind = 'query'
