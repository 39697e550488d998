-- with last_reviews
SELECT request_id, review_id, reviewed_at, reviewer, verdict AS decision, comments,
       coalesce(array_to_string(list_sort(list_distinct(controls_attested)), ','), '') AS controls_attested
FROM last_reviews
