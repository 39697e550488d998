-- with viewed: customer_cells
-- with masked_cells
SELECT customer_id, seen['account_id'] AS account_id, seen['customer_name'] AS customer_name,
       seen['email'] AS email, seen['region'] AS region, seen['country'] AS country,
       seen['account_status'] AS account_status, seen['marketing_consent'] AS marketing_consent,
       signup_date, closed_date, arr
FROM masked_cells
