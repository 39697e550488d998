SELECT * FROM (
    SELECT r.rule_id, unnest([
               CASE WHEN r.instruction_id IS NULL
                     AND r.rule_type IN ('permitted_use', 'prohibited_use', 'ai_governance', 'transfer')
                    THEN 'no_instruction' END,
               CASE WHEN r.instruction_id IS NOT NULL AND i.rule_id IS NULL THEN 'dangling_instruction' END,
               CASE WHEN i.full_table_name <> r.full_table_name THEN 'foreign_instruction' END,
               CASE WHEN g.full_table_name IS NULL THEN 'ungoverned_table' END]) AS problem,
           r.full_table_name, r.instruction_id, i.full_table_name AS instruction_table
    FROM deployed_rules r
    LEFT JOIN (FROM deployed_rules WHERE rule_type = 'instruction') i ON i.rule_id = r.instruction_id
    LEFT JOIN governed_tables g ON g.full_table_name = r.full_table_name
    WHERE r.rule_type <> 'instruction'
)
WHERE problem IS NOT NULL
