SELECT *, 'HUB.MAIN.CUSTOMERS' AS full_table_name, 'DATA_ANALYST' AS actor_role,
       MAP {'account_id': account_id, 'customer_name': customer_name, 'email': email, 'region': region,
            'country': country, 'account_status': account_status, 'marketing_consent': marketing_consent} AS cells
FROM customers
