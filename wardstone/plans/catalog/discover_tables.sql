SELECT search_name, full_table_name, sensitivity, enforcement_mode, has_pii, domain, owner
FROM (
    SELECT 'hub' AS search_name, * FROM governed_tables WHERE database_name = 'HUB' AND schema_name = 'MAIN'
    UNION ALL
    SELECT 'sensitive_pii', * FROM governed_tables
    WHERE has_pii AND lower(sensitivity) IN ('confidential', 'high', 'restricted', 'critical')
    UNION ALL
    SELECT 'tagged', * FROM governed_tables
    WHERE domain = 'Members' AND list_has_any(compliance_frameworks, ['no_model_training', 'transfer_limited'])
    UNION ALL
    SELECT 'no_pii', * FROM governed_tables WHERE has_pii IS NOT TRUE
)
