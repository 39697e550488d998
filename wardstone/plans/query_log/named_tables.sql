-- with cleaned_statements
-- with statement_tokens
SELECT request_id, full_table_name,
       row_number() OVER (PARTITION BY request_id ORDER BY min(place))::INTEGER AS table_no,
       count(*) AS mentions
FROM statement_tokens JOIN governed_tables ON full_table_name = token
GROUP BY request_id, full_table_name
