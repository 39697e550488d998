-- with asked: normalized_asks
-- with rules: typed_rules
-- with use_decisions
-- with query_decisions
-- Each row of "asks" twice: decided by its table, and by its SQL.
SELECT * FROM asked JOIN (
    SELECT *, false AS by_sql FROM use_decisions UNION ALL SELECT *, true FROM query_decisions
) USING (request_id)
