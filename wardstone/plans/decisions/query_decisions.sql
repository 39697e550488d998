-- with named_tables
-- with used_columns
-- with reason_wording
-- Each request of "asked", decided by "rules" as a request to run its SQL.
WITH ruled AS (
    SELECT a.request_id,
           bool_or(rule_type = 'ai_governance' AND bans_training AND training) AS trains,
           bool_or(rule_type = 'prohibited_use' AND list_contains(uses, purpose_asked)) AS prohibited
    FROM asked a JOIN named_tables USING (request_id) JOIN rules USING (full_table_name)
    WHERE enforced GROUP BY a.request_id
)
SELECT request_id, verdict[1] AS decision, reason_codes, evidence_prefix || request_id AS new_evidence_id,
       rationale, next_step, obligations, controls
FROM (
    SELECT request_id, CASE
        WHEN NOT names_table THEN ['UNKNOWN', 'TABLE_NOT_FOUND']
        WHEN trains THEN ['DENY', 'AI_TRAINING_BLOCKED']
        WHEN prohibited AND exposing AND purpose_asked IN ('marketing', 'advertising', 'personalization')
            THEN ['DENY', 'PROHIBITED_USE,PII_SELECTED_FOR_MARKETING']
        WHEN prohibited THEN ['DENY', 'PROHIBITED_USE']
        WHEN exposing THEN ['CONDITIONAL', 'PII_MINIMIZATION_REQUIRED,MASKING_REQUIRED']
        ELSE ['ALLOW', 'NO_RESTRICTED_COLUMNS_SELECTED'] END AS verdict
    FROM (
        SELECT request_id, purpose_asked,
               request_id IN (SELECT request_id FROM named_tables) AS names_table,
               request_id IN (SELECT request_id FROM used_columns WHERE is_selected AND is_masked) AS exposing
        FROM asked
    ) LEFT JOIN ruled USING (request_id)
) JOIN reason_wording ON reason_codes = verdict[2]
