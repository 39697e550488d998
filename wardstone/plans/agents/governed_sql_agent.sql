-- with distinct_requests
-- with typed_rules
WITH drafts(draft_query, intended_use, selected) AS (
    VALUES ('contact_list', 'marketing', ['CUSTOMER_NAME', 'EMAIL']),
           ('customer_detail', 'analytics', ['CUSTOMER_ID', 'EMAIL', 'ARR']),
           ('revenue_rollup', 'analytics', ['REGION', 'ACCOUNT_STATUS', 'ARR'])
), checked AS (
    SELECT draft_query, intended_use, CASE
        WHEN NOT EXISTS (FROM governed_tables WHERE full_table_name = 'HUB.MAIN.CUSTOMERS') THEN 'UNKNOWN'
        WHEN EXISTS (FROM typed_rules WHERE full_table_name = 'HUB.MAIN.CUSTOMERS' AND enforced
                     AND rule_type = 'prohibited_use' AND list_contains(uses, intended_use)) THEN 'DENY'
        WHEN EXISTS (FROM column_details WHERE full_table_name = 'HUB.MAIN.CUSTOMERS'
                     AND list_contains(selected, column_name) AND masking_type IS NOT NULL
                     AND list_contains(exempt_roles, 'DATA_ANALYST') IS NOT TRUE) THEN 'CONDITIONAL'
        ELSE 'ALLOW' END AS decision
    FROM drafts
), questions AS (
    SELECT request_id, CASE
        WHEN lower(question) LIKE '%marketing%' OR lower(question) LIKE '%email campaign%' THEN 'contact_list'
        WHEN lower(question) LIKE '%email%' OR lower(question) LIKE '%identify%' THEN 'customer_detail'
        ELSE 'revenue_rollup' END AS draft_query
    FROM distinct_requests WHERE kind = 'question'
)
SELECT request_id, draft_query, intended_use, decision,
       CASE decision WHEN 'DENY' THEN 'block' WHEN 'ALLOW' THEN 'approve' ELSE 'revise' END AS route,
       CASE route WHEN 'approve' THEN draft_query WHEN 'revise' THEN 'revenue_rollup' END AS final_query,
       CASE final_query
           WHEN 'contact_list'
               THEN 'SELECT customer_name, email FROM HUB.MAIN.CUSTOMERS WHERE account_status = ''active'''
           WHEN 'customer_detail' THEN 'SELECT customer_id, email, arr FROM HUB.MAIN.CUSTOMERS WHERE region = ''EU'''
           WHEN 'revenue_rollup' THEN 'SELECT region, account_status, SUM(arr) AS arr FROM HUB.MAIN.CUSTOMERS '
               || 'WHERE account_status = ''active'' GROUP BY region, account_status' END AS final_sql
FROM questions JOIN checked USING (draft_query)
