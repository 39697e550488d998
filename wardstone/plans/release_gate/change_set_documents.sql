-- Each file with its id and the path of its array of changes, which is null for a bad file.
SELECT *,
       CASE WHEN json_type(doc) = 'ARRAY' THEN '$' WHEN json_type(doc, '$.changes') = 'ARRAY' THEN '$.changes' END
           AS changes_at,
       CASE WHEN changes_at IS NULL THEN NULL
            WHEN json_type(doc, '$.change_set_id') = 'VARCHAR' AND (doc ->> '$.change_set_id') <> ''
                THEN doc ->> '$.change_set_id'
            ELSE 'ad-hoc' END AS change_set_id
FROM (SELECT *, try_cast(content AS JSON) AS doc FROM change_set_files)
