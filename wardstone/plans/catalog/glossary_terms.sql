WITH entries AS (
    SELECT DISTINCT full_table_name, lower(trim(d.term, E' \t\r\n')) AS term, d.definition, domain
    FROM (SELECT *, unnest(definitions) AS d FROM governed_tables)
)
SELECT *, count(DISTINCT full_table_name) OVER (PARTITION BY term) AS table_count,
       count(DISTINCT definition) OVER (PARTITION BY term) AS definition_count
FROM entries
WHERE term <> ''
