-- with change_set_documents
-- with change_entries
SELECT file_id, change_no, change_set_id, change_id, kind, txt['$.source_path'] AS source_path, check_kind,
       txt['$.change_id'] IS NOT NULL AND txt['$.kind'] IS NOT NULL AND txt['$.description'] IS NOT NULL
           AS is_documented,
       problem
FROM change_entries
UNION ALL
SELECT file_id, 0, NULL, NULL, NULL, NULL, NULL, NULL, 'bad_file'
FROM change_set_documents WHERE changes_at IS NULL
