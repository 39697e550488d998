SELECT region, account_status, sum(arr)::DECIMAL(22, 2) AS arr
FROM customers
WHERE account_status = 'active'
GROUP BY region, account_status
