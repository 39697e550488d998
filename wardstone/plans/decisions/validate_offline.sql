-- with logged_asks
SELECT request_id, verdict[1] AS decision, verdict[2] AS reason_codes, verdict[3] AS action_type,
       verdict[4] AS status
FROM (
    SELECT request_id, CASE
        WHEN purpose_asked IN ('marketing', 'advertising', 'personalization')
            THEN ['DENY', 'PROHIBITED_USE,PII_SELECTED_FOR_MARKETING', 'block', 'ok']
        WHEN training THEN ['DENY', 'AI_TRAINING_BLOCKED', 'block', 'ok']
        WHEN contains(upper(sql_text), 'EMAIL') OR contains(upper(sql_text), 'CUSTOMER_NAME')
             OR contains(upper(sql_text), 'SELECT *')
            THEN ['CONDITIONAL', 'PII_MINIMIZATION_REQUIRED,MASKING_REQUIRED', 'revise_query', 'warning']
        ELSE ['ALLOW', 'NO_RESTRICTED_COLUMNS_SELECTED', 'proceed', 'ok'] END AS verdict
    FROM logged_asks WHERE kind = 'query'
)
