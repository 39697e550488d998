-- with decided_requests
SELECT d.request_id, r.review_id, d.reviewer_queue,
       CASE WHEN r.review_id IS NULL THEN 'pending_human_review'
            WHEN verdict = 'reject' THEN 'rejected_by_reviewer'
            WHEN verdict = 'approve'
                 AND list_has_all(coalesce(controls_attested, []), coalesce(required_attestations, []))
                THEN 'resumed_with_controls'
            ELSE 'requires_changes' END AS status
FROM decided_requests d
LEFT JOIN (SELECT DISTINCT *, lower(trim(decision, E' \t\r\n')) AS verdict FROM reviews) r
    ON r.request_id = d.request_id AND r.reviewed_at BETWEEN d.requested_at AND d.requested_at + INTERVAL 7 DAYS
WHERE d.decision = 'CONDITIONAL'
