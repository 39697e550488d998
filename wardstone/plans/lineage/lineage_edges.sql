WITH entries AS (
    SELECT *, 'sources' AS side, upper(trim(unnest(lineage_sources), E' \t\r\n')) AS entry FROM governed_tables
    UNION ALL
    SELECT *, 'dependents', upper(trim(unnest(lineage_dependents), E' \t\r\n')) FROM governed_tables
), resolved AS (
    SELECT full_table_name, side,
           CASE WHEN contains(entry, '.') THEN entry
                ELSE database_name || '.' || schema_name || '.' || entry END AS other
    FROM entries WHERE entry <> ''
), links AS (
    SELECT CASE side WHEN 'sources' THEN other ELSE full_table_name END AS upstream,
           CASE side WHEN 'sources' THEN full_table_name ELSE other END AS downstream,
           CASE WHEN count(DISTINCT side) = 2 THEN 'both' ELSE min(side) END AS declared_by
    FROM resolved GROUP BY 1, 2
)
SELECT links.*, u.full_table_name IS NOT NULL AS upstream_governed,
       d.full_table_name IS NOT NULL AS downstream_governed,
       coalesce(array_to_string(list_sort(list_distinct(d.lineage_transformations)), ','), '') AS transformations
FROM links
LEFT JOIN governed_tables u ON u.full_table_name = upstream
LEFT JOIN governed_tables d ON d.full_table_name = downstream
