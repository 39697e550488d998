-- with reply_fields
SELECT log_id,
       CASE WHEN typ['$.data.decision.decision'] IS NOT NULL THEN str['$.data.decision.decision']
            WHEN nested OR overall IS NOT NULL THEN overall
            ELSE str['$.data.decision'] END AS decision,
       CASE WHEN typ['$.data.decision.rationale'] IS NOT NULL THEN str['$.data.decision.rationale']
            WHEN nested THEN txt['$.data.summary']
            WHEN overall IS NOT NULL THEN str['$.data.summary']
            ELSE str['$.data.rationale'] END AS rationale,
       CASE WHEN typ['$.data.agent_action.type'] IS NOT NULL THEN str['$.data.agent_action.type']
            WHEN overall = 'DENY' THEN 'block'
            WHEN (doc -> '$.data.agent_action.rewrite_required')::VARCHAR = 'true' THEN 'revise_query'
            WHEN overall = 'ALLOW' THEN 'proceed'
            ELSE 'review_controls' END AS action_type,
       CASE WHEN typ['$.data.agent_action.message'] IS NOT NULL THEN str['$.data.agent_action.message']
            ELSE coalesce(nullif(advice, ''), 'Review the validation result before proceeding.')
       END AS action_message,
       CASE WHEN typ['$.data.validation_id'] IS NOT NULL THEN str['$.data.validation_id']
            ELSE txt['$.data.agent_action.validation_id'] END AS validation_id,
       CASE (doc -> '$.data.agent_action.can_execute_query')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false
       END AS can_execute_query
FROM (SELECT *, txt['$.data.overall_decision'] AS overall FROM reply_fields)
WHERE tool_name = 'validate_query_context'
