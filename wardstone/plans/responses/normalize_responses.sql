-- with reply_fields
SELECT log_id, txt['$.status'] AS status, decision, gate_evidence_id,
       coalesce(txt['$.data.decision_id'], txt['$.data.validation_id'], txt['$.request_id']) AS workflow_evidence_id,
       coalesce(txt['$.data.validation_id'], txt['$.data.agent_action.validation_id']) AS validation_id,
       coalesce(array_to_string(
           [c ->> '$' FOR c IN CASE WHEN nested THEN json_extract(doc, '$.data.decision.reason_codes[*]')
                                    ELSE json_extract(doc, '$.data.reason_codes[*]') END
            IF json_type(c) = 'VARCHAR'], ','), '') AS reason_codes,
       coalesce(CASE WHEN nested THEN txt['$.data.decision.rationale'] ELSE txt['$.data.rationale'] END,
                txt['$.data.summary'], '') AS rationale
FROM reply_fields
