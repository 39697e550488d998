-- with authorizations
SELECT (3 - grouping(tbl) - grouping(purpose_asked) - grouping(role))::INTEGER AS depth,
       tbl AS table_name, purpose_asked AS intended_use, role AS actor_role,
       count(*) AS requests,
       count(*) FILTER (decision = 'ALLOW') AS allowed,
       count(*) FILTER (decision = 'CONDITIONAL') AS conditional,
       count(*) FILTER (decision = 'DENY') AS denied,
       count(*) FILTER (decision = 'UNKNOWN') AS undecided
FROM authorizations
GROUP BY ROLLUP (tbl, purpose_asked, role)
HAVING count(*) > 0
