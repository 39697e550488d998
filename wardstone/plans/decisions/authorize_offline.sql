-- with logged_asks
SELECT request_id, verdict[1] AS decision, verdict[2] AS reason_codes, verdict[3] AS action_type
FROM (
    SELECT request_id, CASE
        WHEN op = 'train' AND tbl = 'HUB.MAIN.SUPPORT_TICKETS' THEN ['DENY', 'AI_TRAINING_BLOCKED', 'block']
        WHEN op = 'export' AND to_system = 'partner_crm'
            THEN ['CONDITIONAL', 'TRANSFER_CONDITIONAL', 'proceed_with_controls']
        WHEN op = 'export' AND to_system IN ('ads_platform', 'external_llm_vendor')
            THEN ['DENY', 'TRANSFER_DENIED', 'block']
        WHEN purpose_asked IN ('marketing', 'advertising', 'personalization')
            THEN ['DENY', 'PROHIBITED_USE', 'block']
        WHEN purpose_asked IN ('analytics', 'reporting')
            THEN ['CONDITIONAL', 'PII_MINIMIZATION_REQUIRED,MASKING_REQUIRED', 'proceed_with_controls']
        ELSE ['UNKNOWN', '', 'ask_for_more_context'] END AS verdict
    FROM logged_asks WHERE kind = 'authorization'
)
