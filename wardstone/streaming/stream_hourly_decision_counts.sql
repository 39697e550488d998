-- with authorizations
SELECT date_trunc('hour', requested_at) AS hour_start, tbl AS table_name, decision, count(*) AS requests
FROM authorizations
GROUP BY 1, 2, 3
