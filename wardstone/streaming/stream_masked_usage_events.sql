-- with masked_usage_events
SELECT * FROM masked_usage_events
