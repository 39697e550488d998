-- with viewed: event_cells
-- with masked_cells
SELECT event_id, customer_id, seen['event_type'] AS event_type, event_ts, seen['feature_name'] AS feature_name,
       seen['device_id'] AS device_id, seen['region'] AS region
FROM masked_cells
