-- with asks: replayed_calls
-- with decided_both_ways
SELECT request_id AS log_id, recorded_decision, decision AS current_decision, reason_codes,
       CASE WHEN decision = recorded_decision THEN 'same'
            WHEN 'UNKNOWN' IN (decision, recorded_decision) THEN 'unclear'
            WHEN decision > recorded_decision THEN 'stricter'
            ELSE 'looser' END AS drift
FROM decided_both_ways
WHERE NOT by_sql
