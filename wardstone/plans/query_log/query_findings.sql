-- with asked: validations
-- with used_columns
-- with reason_wording
WITH exposed AS (
    SELECT request_id, reason_codes, decision, full_table_name || '.' || column_name AS name,
           'Selected although masked for this role: ' AS lead_in
    FROM used_columns JOIN asked USING (request_id) WHERE is_selected AND is_masked
)
SELECT request_id, split_part(reason_codes, ',', 1) AS code, '' AS subject, 'error' AS severity,
       (SELECT rationale FROM reason_wording w WHERE w.reason_codes = code) AS message
FROM asked WHERE decision = 'DENY'
UNION ALL
SELECT request_id, 'PII_COLUMN_SELECTED', string_agg(name, ',' ORDER BY name), 'error',
       min(lead_in) || string_agg(name, ',' ORDER BY name)
FROM exposed WHERE contains(reason_codes, 'PII_SELECTED_FOR_MARKETING') GROUP BY request_id
UNION ALL
SELECT request_id, 'PII_COLUMN_SELECTED', name, 'warning', lead_in || name
FROM exposed WHERE decision = 'CONDITIONAL'
