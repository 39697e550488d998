SELECT if('customer_id' IN withheld, NULL, customer_id) AS customer_id,
       if('account_id' IN withheld, NULL, account_id) AS account_id,
       if('customer_name' IN withheld, NULL, customer_name) AS customer_name,
       if('email' IN withheld, NULL, email) AS email,
       if('region' IN withheld, NULL, region) AS region,
       if('country' IN withheld, NULL, country) AS country,
       if('account_status' IN withheld, NULL, account_status) AS account_status,
       if('marketing_consent' IN withheld, NULL, marketing_consent) AS marketing_consent,
       if('signup_date' IN withheld, NULL, signup_date) AS signup_date,
       if('closed_date' IN withheld, NULL, closed_date) AS closed_date,
       if('arr' IN withheld, NULL, arr) AS arr,
       coalesce(array_to_string(withheld, ','), '') AS withheld_columns
FROM (
    SELECT *, (
        SELECT list(lower(column_name) ORDER BY lower(column_name)) FROM column_details
        WHERE full_table_name = 'HUB.MAIN.CUSTOMERS' AND masking_type IS NOT NULL
          AND column_name IN (SELECT upper(column_name) FROM (DESCRIBE customers))
    ) AS withheld
    FROM customers
)
