SELECT item_id AS search_id, text FROM benchmark
