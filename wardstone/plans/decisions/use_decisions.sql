-- with applying_rules
-- with reason_wording
-- Each request of "asked", decided by "rules" as a request to use its table.
WITH hits AS (
    SELECT request_id, list(rule_type || ':' || effect) AS hit,
           concat_ws(' ',
               CASE WHEN bool_or(requires_approval AND rule_type = 'transfer') THEN 'Approval required.' END,
               CASE WHEN bool_or(requires_anonymization AND rule_type = 'transfer')
                    THEN 'Anonymization required before transfer.' END) AS demands
    FROM applying_rules WHERE enforced OR rule_type = 'permitted_use' GROUP BY request_id
)
SELECT request_id, verdict[1] AS decision, reason_codes, evidence_prefix || request_id AS new_evidence_id,
       rationale, next_step, obligations,
       CASE WHEN reason_codes = 'TRANSFER_CONDITIONAL' AND demands <> '' THEN demands ELSE controls END AS controls
FROM (
    SELECT a.request_id, demands, CASE
        WHEN NOT EXISTS (FROM governed_tables g WHERE g.full_table_name = a.tbl)
            THEN ['UNKNOWN', 'TABLE_NOT_FOUND']
        WHEN list_contains(hit, 'ai_governance:deny') THEN ['DENY', 'AI_TRAINING_BLOCKED']
        WHEN list_contains(hit, 'prohibited_use:deny') THEN ['DENY', 'PROHIBITED_USE']
        WHEN op = 'export' AND (to_system IS NULL OR to_place IS NULL OR from_place IS NULL)
            THEN ['UNKNOWN', 'CONTEXT_REQUIRED']
        WHEN list_contains(hit, 'transfer:deny') THEN ['DENY', 'TRANSFER_DENIED']
        WHEN list_contains(hit, 'transfer:conditional') THEN ['CONDITIONAL', 'TRANSFER_CONDITIONAL']
        WHEN op = 'export' AND EXISTS (
                FROM rules r WHERE r.full_table_name = a.tbl AND rule_type = 'transfer' AND enforced)
            THEN ['CONDITIONAL', 'TRANSFER_DEFAULT']
        WHEN list_contains(hit, 'permitted_use:allow') IS NOT TRUE THEN ['UNKNOWN', 'NO_MATCHING_RULE']
        WHEN a.request_id IN (
                SELECT b.request_id FROM asked b JOIN column_details c ON c.full_table_name = b.tbl
                WHERE (len(b.cols) = 0 OR list_contains(b.cols, c.column_name))
                  AND c.masking_type IS NOT NULL AND list_contains(c.exempt_roles, b.role) IS NOT TRUE)
            THEN ['CONDITIONAL', 'PII_MINIMIZATION_REQUIRED,MASKING_REQUIRED']
        ELSE ['ALLOW', 'PERMITTED_USE'] END AS verdict
    FROM asked a LEFT JOIN hits USING (request_id)
) JOIN reason_wording ON reason_codes = verdict[2]
