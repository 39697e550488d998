WITH roles AS (
    SELECT actor_role, (
        SELECT list(column_name) FROM column_details
        WHERE full_table_name = 'HUB.MAIN.CUSTOMERS' AND masking_type IS NOT NULL
          AND list_contains(exempt_roles, actor_role) IS NOT TRUE
    ) AS hidden
    FROM unnest(['DATA_ANALYST', 'PRIVACY_OFFICER']) given(actor_role)
)
SELECT actor_role,
       if('REGION' IN hidden, NULL, region) AS region,
       if('CUSTOMER_NAME' IN hidden, NULL, customer_name) AS customer_name,
       if('EMAIL' IN hidden, NULL, email) AS email,
       coalesce(array_to_string([lower(k) FOR k IN ['REGION', 'CUSTOMER_NAME', 'EMAIL'] IF k IN hidden], ','), '')
           AS dropped_columns,
       sum(arr)::DECIMAL(22, 2) AS arr
FROM (SELECT *, unnest(['DATA_ANALYST', 'PRIVACY_OFFICER']) AS actor_role FROM customers)
JOIN roles USING (actor_role)
WHERE account_status = 'active'
GROUP BY 1, 2, 3, 4, 5
