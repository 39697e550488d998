-- with asked: logged_asks
-- with rules: typed_rules
-- with use_decisions
SELECT * FROM asked JOIN use_decisions USING (request_id) WHERE kind = 'authorization'
