-- with asks: distinct_requests
-- with normalized_asks
SELECT * FROM normalized_asks
