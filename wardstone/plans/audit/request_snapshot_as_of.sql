-- with distinct_requests
-- with reply_fields
WITH snapshots AS (
    SELECT max(txt['$.snapshot_id']) AS snapshot_id, try_strptime(txt['$.as_of'], '%Y-%m-%dT%H:%M:%SZ') AS as_of
    FROM reply_fields
    WHERE txt['$.snapshot_id'] IS NOT NULL AND strftime(as_of, '%Y-%m-%dT%H:%M:%SZ') = txt['$.as_of']
    GROUP BY as_of
)
SELECT request_id, requested_at, snapshot_id, as_of
FROM distinct_requests ASOF LEFT JOIN snapshots ON requested_at >= as_of
