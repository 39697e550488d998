SELECT 'release' AS request_id, 'HUB.MAIN.PRODUCT_USAGE_EVENTS' AS table_name, NULL::VARCHAR[] AS column_names,
       NULL::VARCHAR AS sql_text, 'read' AS operation, 'analytics' AS intended_use, 'DATA_ANALYST' AS actor_role,
       NULL::STRUCT(system VARCHAR, jurisdiction VARCHAR) AS destination, NULL::VARCHAR AS consumer_jurisdiction
