-- with distinct_requests
-- with governed_sql_agent
-- with searches: question_texts
-- with corpus: policy_texts
-- with keyword_ranking
SELECT request_id, decision, a.doc_id AS first_source, a.score AS first_score,
       b.doc_id AS second_source, b.score AS second_score
FROM (
    SELECT request_id, decision, CASE WHEN decision <> 'DENY' THEN coalesce(question, '') END AS search_id
    FROM governed_sql_agent JOIN distinct_requests USING (request_id)
)
LEFT JOIN (FROM keyword_ranking WHERE place = 1) a USING (search_id)
LEFT JOIN (FROM keyword_ranking WHERE place = 2) b USING (search_id)
