-- with decided_requests
-- with authorize_offline
-- with validate_offline
SELECT d.kind, d.decision, d.reason_codes, o.decision AS offline_decision,
       CASE WHEN o.decision = d.decision THEN 'same'
            WHEN 'UNKNOWN' IN (o.decision, d.decision) THEN 'unclear'
            WHEN o.decision > d.decision THEN 'stricter'
            ELSE 'looser' END AS offline_is,
       count(*) AS requests
FROM decided_requests d
JOIN (FROM authorize_offline UNION ALL BY NAME FROM validate_offline) o USING (request_id)
GROUP BY ALL
