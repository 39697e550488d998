-- with reply_fields
SELECT log_id, decision,
       CASE WHEN decision_class = 'ALLOW' THEN 'Proceed and record the evidence ID with the workflow.'
            ELSE advice END AS gate_action,
       CASE WHEN decision_class = 'ALLOW' THEN 'No exception required. ' || gate_action
            WHEN advice NOT IN ('', 'explain_why') THEN advice
            WHEN decision_class = 'CONDITIONAL' THEN 'Human review is required before the workflow can resume.'
            WHEN decision_class = 'DENY'
                THEN 'Do not resume this workflow. Change the request or deployed policy before retrying.'
            ELSE 'Route this request to the policy owner for review.' END AS reviewer_note
FROM reply_fields
