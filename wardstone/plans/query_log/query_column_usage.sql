-- with asked: logged_queries
-- with used_columns
SELECT request_id, full_table_name, column_name, is_mentioned, is_selected, coalesce(is_pii, false) AS is_pii,
       coalesce(effective_sensitivity, 'internal') AS effective_sensitivity, masking_type
FROM used_columns
