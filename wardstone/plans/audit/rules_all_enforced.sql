-- with typed_rules
SELECT * REPLACE (true AS enforced) FROM typed_rules
