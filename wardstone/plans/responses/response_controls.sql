-- with reply_fields
-- Structured entries are spelled out here for flat ASCII objects only.
WITH held AS (
    SELECT log_id, decision_class, key, key_no, json_extract(doc, '$.data.' || key) AS value
    FROM (SELECT *, unnest(['conditions', 'obligations', 'required_controls']) AS key, unnest([1, 2, 3]) AS key_no
          FROM reply_fields)
), entries AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (SELECT *, CASE WHEN json_type(value) = 'VARCHAR' THEN [value] ELSE json_extract(value, '$[*]') END AS items
          FROM held)
), listed AS (
    SELECT log_id, list_name, [key_no, item_no] AS place, CASE
        WHEN list_name = 'obligations' AND json_type(value) = 'VARCHAR' THEN item ->> '$'
        WHEN json_type(item) = 'VARCHAR' THEN trim(item ->> '$', E' \t\r\n')
        WHEN json_type(item) = 'OBJECT' THEN '{' || array_to_string(
            [to_json(k) || ': ' || json_extract(item, k) FOR k IN list_sort(json_keys(item))], ', ') || '}'
        END AS control
    FROM (SELECT *, unnest(['gate', 'workflow', 'obligations']) AS list_name FROM entries)
    WHERE CASE list_name WHEN 'gate' THEN decision_class <> 'ALLOW' WHEN 'workflow' THEN key <> 'obligations'
               ELSE key = 'obligations' END
)
SELECT log_id, list_name,
       row_number() OVER (PARTITION BY log_id, list_name ORDER BY min(place))::INTEGER AS control_no, control
FROM listed
WHERE control <> ''
GROUP BY log_id, list_name, control
