-- with change_set_documents
-- Each entry of each readable file; txt maps its paths to its non-empty strings.
WITH entries AS (
    SELECT file_id, change_set_id, unnest(changes) AS entry, generate_subscripts(changes, 1)::INTEGER AS change_no
    FROM (SELECT *, json_extract(json_extract(doc, changes_at), '$[*]') AS changes FROM change_set_documents)
), texts AS (
    SELECT file_id, change_no, map(list(t.fullkey), list(t.atom ->> '$')) AS txt
    FROM entries, json_tree(entry) t
    WHERE t.type = 'VARCHAR' AND (t.atom ->> '$') <> ''
    GROUP BY file_id, change_no
)
SELECT *,
       coalesce(txt['$.change_id'], 'unknown') AS change_id,
       trim(txt['$.kind'], E' \t\r\n') AS kind,
       CASE WHEN kind IN ('sql_model', 'migration_sql', 'ad_hoc_sql') THEN 'query'
            WHEN kind IN ('export_job', 'ai_training_job', 'tool_use', 'data_job') THEN 'authorization'
       END AS check_kind,
       CASE WHEN check_kind IS NULL THEN 'unsupported_kind'
            WHEN check_kind = 'query' AND txt['$.sql'] IS NULL THEN 'missing_sql'
            WHEN check_kind = 'authorization' AND txt['$.table_name'] IS NULL THEN 'missing_table'
       END AS problem
FROM entries LEFT JOIN texts USING (file_id, change_no)
