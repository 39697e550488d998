-- with lineage_edges
WITH RECURSIVE paths(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT upstream, downstream, 1 FROM lineage_edges
    UNION ALL
    SELECT DISTINCT p.upstream, e.downstream, p.hops + 1
    FROM paths p JOIN lineage_edges e ON e.upstream = p.downstream
    WHERE NOT EXISTS (FROM recurring.paths k WHERE k.upstream = p.upstream AND k.downstream = e.downstream)
)
SELECT * FROM paths WHERE upstream <> downstream
