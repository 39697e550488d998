-- with asks: release_request
-- with decided_both_ways
-- with retention_periods
-- with regional_rules
-- with viewed: event_cells
-- with masked_cells
SELECT event_id, customer_id, seen['event_type'] AS event_type, event_ts, seen['feature_name'] AS feature_name,
       seen['device_id'] AS device_id, seen['region'] AS region,
       drops_foreign IS NOT NULL AND (e.region IN ('EU', 'CA')) IS NOT TRUE AS flagged
FROM masked_cells e
LEFT JOIN retention_periods USING (full_table_name)
LEFT JOIN regional_rules USING (full_table_name)
WHERE (SELECT decision FROM decided_both_ways WHERE NOT by_sql) IN ('ALLOW', 'CONDITIONAL')
  AND (retention_action IN ('archive', 'delete') AND event_ts::DATE + period <= DATE '2026-07-01') IS NOT TRUE
  AND (drops_foreign IS NOT TRUE OR e.region IN ('EU', 'CA'))
