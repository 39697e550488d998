-- with distinct_requests
SELECT request_id, call_name, arguments ->> 'columns_csv' AS columns_csv,
       array_to_string(list_sort(json_keys(arguments)), ',') AS argument_names, arguments::VARCHAR AS payload
FROM (
    SELECT request_id,
           CASE kind WHEN 'query' THEN 'validate-query-context' ELSE 'authorize-use' END AS call_name,
           json_merge_patch('{}', json_object(
               'actor_role', actor_role,
               'columns_csv', if(kind = 'query', NULL, list_aggregate(column_names, 'string_agg', ',')),
               'consumer_jurisdiction', consumer_jurisdiction,
               'destination_jurisdiction', destination.jurisdiction,
               'destination_system', destination.system,
               'intended_use', coalesce(nullif(intended_use, ''), 'analytics'),
               'operation', coalesce(nullif(operation, ''), 'read'),
               'raw_request_text', if(kind = 'query', NULL, description),
               'sql_text', if(kind = 'query', sql_text, NULL),
               'table_name', if(kind = 'query', NULL, table_name))) AS arguments
    FROM distinct_requests
    WHERE kind IN ('authorization', 'query')
)
