-- with reply_fields
SELECT log_id, decision,
       coalesce(txt['$.data.decision'], txt['$.data.decision.decision'], txt['$.data.decision.overall_decision'],
                txt['$.data.overall_decision'], 'UNKNOWN') AS raw_decision,
       CASE decision_class WHEN 'ALLOW' THEN 'pass' WHEN 'CONDITIONAL' THEN 'needs_controls'
            WHEN 'DENY' THEN 'fail' ELSE 'needs_review' END AS gate,
       CASE decision_class WHEN 'ALLOW' THEN 'ready_without_exception' WHEN 'CONDITIONAL' THEN 'pending_human_review'
            WHEN 'DENY' THEN 'blocked_by_policy' ELSE 'needs_policy_review' END AS workflow_status,
       CASE decision WHEN 'DENY' THEN 'block' WHEN 'ALLOW' THEN 'approve' ELSE 'revise' END AS agent_route,
       CASE raw_decision WHEN 'ALLOW' THEN 'index' WHEN 'CONDITIONAL' THEN 'prepare_controls_first'
            ELSE 'do_not_index' END AS ingestion_gate,
       CASE raw_decision WHEN 'ALLOW' THEN 'execute' WHEN 'CONDITIONAL' THEN 'defer_for_controls'
            ELSE 'block' END AS tool_outcome,
       raw_decision <> 'DENY' AS invoke_tool
FROM reply_fields
