SELECT full_table_name, retention_action, try_cast(period AS INTERVAL) AS period
FROM (SELECT *, lower(trim(retention_period, E' \t\r\n')) AS period FROM governed_tables)
WHERE regexp_full_match(period, '[0-9]{1,3} (day|month|year)s?')
