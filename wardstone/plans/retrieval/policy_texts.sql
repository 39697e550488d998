SELECT file_path AS doc_id, content AS text
FROM policy_files
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY committed_at DESC, file_id DESC) = 1
