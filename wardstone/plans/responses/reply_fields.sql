-- The replies that are JSON objects, with maps from each path to its JSON type (typ), its string
-- (str) and its non-empty string (txt).
WITH bodies AS (
    SELECT * FROM (SELECT *, try_cast(body AS JSON) AS doc FROM recorded_responses) WHERE json_type(doc) = 'OBJECT'
), nodes AS (
    SELECT log_id, t.fullkey AS path, t.type, CASE WHEN t.type = 'VARCHAR' THEN t.atom ->> '$' END AS text
    FROM bodies, json_tree(doc) t
), paths AS (
    SELECT log_id, map(list(path), list(type)) AS typ, map(list(path), list(text)) AS str,
           map(list(path), list(nullif(text, ''))) AS txt
    FROM nodes GROUP BY log_id
)
SELECT *,
       coalesce(typ['$.data.decision'] = 'OBJECT', false) AS nested,
       upper(CASE WHEN nested
                  THEN coalesce(txt['$.data.decision.decision'], txt['$.data.decision.overall_decision'], 'UNKNOWN')
                  ELSE coalesce(txt['$.data.decision'], txt['$.data.overall_decision'], 'UNKNOWN') END) AS decision,
       CASE WHEN decision IN ('ALLOW', 'APPROVE', 'APPROVED') THEN 'ALLOW'
            WHEN decision IN ('CONDITIONAL', 'REVIEW', 'WARN', 'WARNING') THEN 'CONDITIONAL'
            WHEN decision IN ('DENY', 'BLOCK', 'BLOCKED', 'REJECT') THEN 'DENY'
            ELSE 'UNKNOWN' END AS decision_class,
       coalesce(txt['$.data.agent_action.message'], txt['$.data.agent_action.safe_next_step'],
                txt['$.data.agent_action.suggested_next_tool'], '') AS advice,
       coalesce(txt['$.data.validation_id'], txt['$.data.decision_id'], txt['$.request_id']) AS gate_evidence_id
FROM bodies JOIN paths USING (log_id)
