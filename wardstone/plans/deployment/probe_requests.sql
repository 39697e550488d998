SELECT *, NULL::VARCHAR AS actor_role, NULL::VARCHAR[] AS column_names
FROM (VALUES
    ('transfer_probe', 'HUB.MAIN.CUSTOMERS', NULL, 'export', 'external_sharing',
     {'system': 'PARTNER_CRM', 'jurisdiction': 'US'}, 'EU'),
    ('query_probe', NULL, 'SELECT customer_id, email, arr FROM HUB.MAIN.CUSTOMERS WHERE region = ''EU''',
     'read', 'analytics', NULL, NULL)
) probes(request_id, table_name, sql_text, operation, intended_use, destination, consumer_jurisdiction)
