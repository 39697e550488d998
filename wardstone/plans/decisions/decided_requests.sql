-- with asks: distinct_requests
-- with decided_both_ways
SELECT * FROM decided_both_ways WHERE kind = CASE WHEN by_sql THEN 'query' ELSE 'authorization' END
