-- with typed_rules
WITH targeted AS (
    SELECT *, CASE
        WHEN rule_type = 'transfer' THEN 'transfer_rules'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'rejected'
        WHEN rule_type = 'instruction' THEN 'instructions'
        WHEN rule_type IN ('permitted_use', 'prohibited_use', 'ai_governance') THEN 'usage_rules'
        WHEN rule_type IN ('column_masking', 'row_access', 'ai_restriction', 'export_review') THEN 'validation_rules'
        ELSE 'rejected' END AS target,
        MAP {'true': true, 'false': false} AS flag
    FROM typed_rules
)
SELECT rule_id, full_table_name, rule_type, target,
       CASE WHEN target = 'transfer_rules' THEN effect
            WHEN target = 'usage_rules' AND json_type(doc, '$.effect') = 'VARCHAR' THEN doc ->> '$.effect'
       END AS effect,
       CASE WHEN target = 'usage_rules' AND len(uses) > 0
            THEN array_to_string(list_sort(list_distinct(uses)), ',') END AS uses,
       CASE WHEN target = 'usage_rules' THEN flag[(doc -> '$.allowTraining')::VARCHAR] END AS allow_training,
       CASE WHEN target = 'usage_rules' THEN flag[(doc -> '$.allowInference')::VARCHAR] END AS allow_inference,
       CASE target WHEN 'transfer_rules' THEN requires_approval
            WHEN 'validation_rules' THEN flag[(doc -> '$.requires_approval')::VARCHAR] END AS requires_approval
FROM targeted
