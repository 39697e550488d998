-- with reply_fields
-- with response_controls
WITH deciding AS (FROM reply_fields WHERE tool_name IN ('authorize_use', 'validate_query_context'))
SELECT log_id, 'unreadable' AS problem FROM recorded_responses ANTI JOIN reply_fields USING (log_id)
UNION ALL SELECT log_id, 'missing_status' FROM reply_fields WHERE typ['$.status'] IS NULL
UNION ALL SELECT log_id, 'missing_data' FROM reply_fields WHERE typ['$.data'] IS NULL
UNION ALL SELECT log_id, 'no_evidence' FROM deciding WHERE gate_evidence_id IS NULL
UNION ALL SELECT log_id, 'denial_without_action' FROM deciding WHERE decision_class = 'DENY' AND advice = ''
UNION ALL SELECT log_id, 'condition_without_control' FROM deciding
          WHERE decision_class = 'CONDITIONAL' AND advice = ''
            AND log_id NOT IN (SELECT log_id FROM response_controls WHERE list_name = 'gate')
