-- with governed_rows
-- with regional_rules
SELECT table_name, row_id, customer_id, region,
       drops_foreign IS NOT NULL AND (region IN ('EU', 'CA')) IS NOT TRUE AS flagged
FROM governed_rows LEFT JOIN regional_rules USING (full_table_name)
WHERE table_name <> 'customer_exports' AND (drops_foreign IS NOT TRUE OR region IN ('EU', 'CA'))
