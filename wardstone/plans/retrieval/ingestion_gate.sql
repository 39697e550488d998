-- with asks: distinct_requests
-- with decided_both_ways
SELECT request_id, asset, decision, reason_codes,
       CASE decision WHEN 'ALLOW' THEN 'index' WHEN 'CONDITIONAL' THEN 'prepare_controls_first'
            ELSE 'do_not_index' END AS gate
FROM decided_both_ways
WHERE asset IS NOT NULL AND by_sql = (sql_text IS NOT NULL)
