WITH counted AS (
    SELECT full_table_name, pii_column_count, classified_column_count, has_pii,
           count(*) FILTER (is_pii) AS personal, count(column_name) AS catalogued
    FROM governed_tables LEFT JOIN column_details USING (full_table_name)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT full_table_name, 'pii_column_count' AS measure, pii_column_count::BIGINT AS stored_value,
           personal AS actual_value FROM counted
    UNION ALL SELECT full_table_name, 'classified_column_count', classified_column_count, catalogued FROM counted
    UNION ALL SELECT full_table_name, 'has_pii', has_pii::BIGINT, least(personal, 1) FROM counted
)
WHERE stored_value IS DISTINCT FROM actual_value
