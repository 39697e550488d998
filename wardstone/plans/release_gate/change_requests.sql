-- with change_entries
-- Accepted changes, shaped like requests.
SELECT 'change-' || file_id || '-' || change_no AS request_id,
       file_id, change_no, change_set_id, change_id, kind, check_kind,
       txt['$.table_name'] AS table_name,
       [txt['$.columns[' || i || ']'] FOR i IN range(json_array_length(entry, '$.columns')::BIGINT)] AS column_names,
       txt['$.sql'] AS sql_text,
       txt['$.operation'] AS operation,
       txt['$.intended_use'] AS intended_use,
       txt['$.actor_role'] AS actor_role,
       {'system': coalesce(txt['$.destination_system'], txt['$.destination.system']),
        'jurisdiction': coalesce(txt['$.destination_jurisdiction'], txt['$.destination.jurisdiction'])}
           AS destination,
       txt['$.consumer_jurisdiction'] AS consumer_jurisdiction
FROM change_entries
WHERE problem IS NULL
