-- with reply_fields
-- Logged authorization calls, shaped like requests.
SELECT log_id AS request_id, decision_class AS recorded_decision,
       str['$.data.table_name'] AS table_name,
       [str['$.data.columns[' || i || ']']
        FOR i IN range(json_array_length(doc, '$.data.columns')::BIGINT)] AS column_names,
       NULL::VARCHAR AS sql_text,
       str['$.data.operation'] AS operation,
       str['$.data.intended_use'] AS intended_use,
       str['$.data.actor_role'] AS actor_role,
       {'system': str['$.data.destination.system'], 'jurisdiction': str['$.data.destination.jurisdiction']}
           AS destination,
       str['$.data.consumer_jurisdiction'] AS consumer_jurisdiction
FROM reply_fields
WHERE tool_name = 'authorize_use' AND txt['$.data.decision'] IS NOT NULL
