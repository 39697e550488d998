-- with logged_asks
SELECT * FROM logged_asks WHERE kind = 'query'
