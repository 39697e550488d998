SELECT *, 'HUB.MAIN.PRODUCT_USAGE_EVENTS' AS full_table_name, 'DATA_ANALYST' AS actor_role,
       MAP {'event_type': event_type, 'feature_name': feature_name, 'device_id': device_id, 'region': region} AS cells
FROM product_usage_events
