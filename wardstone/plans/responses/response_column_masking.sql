-- with reply_fields
WITH entries AS (
    SELECT *, '$.data.columns[' || i || ']' AS entry
    FROM (SELECT *, unnest(range(json_array_length(doc, '$.data.columns')::BIGINT)) AS i
          FROM reply_fields WHERE tool_name = 'inspect_data_meaning')
)
SELECT log_id, (i + 1)::INTEGER AS column_no, str['$.data.table_name'] AS table_name,
       str[entry || '.column_name'] AS column_name,
       CASE WHEN typ[entry || '.masking_type'] IS NOT NULL THEN str[entry || '.masking_type']
            ELSE str[entry || '.masking.type'] END AS masking_type
FROM entries
WHERE typ[entry] = 'OBJECT'
