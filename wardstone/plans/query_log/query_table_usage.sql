-- with asked: logged_queries
-- with named_tables
SELECT * FROM named_tables
