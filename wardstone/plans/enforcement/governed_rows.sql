-- The rows of the four data tables with what retention and row access look at.
SELECT *, 'HUB.MAIN.' || upper(table_name) AS full_table_name FROM (
    SELECT 'customers' AS table_name, customer_id::VARCHAR AS row_id, customer_id, region, closed_date AS trigger_date
    FROM customers
    UNION ALL
    SELECT 'product_usage_events', event_id::VARCHAR, customer_id, region, event_ts::DATE FROM product_usage_events
    UNION ALL SELECT 'support_tickets', ticket_id, customer_id, region, closed_at::DATE FROM support_tickets
    UNION ALL SELECT 'customer_exports', export_id, customer_id, NULL, batch_created_at::DATE FROM customer_exports
)
