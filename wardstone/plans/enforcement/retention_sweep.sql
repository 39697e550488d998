-- with governed_rows
-- with retention_periods
SELECT table_name, row_id, (trigger_date + period)::DATE AS expires_on,
       CASE WHEN retention_action IN ('archive', 'delete') AND expires_on <= DATE '2026-07-01'
            THEN retention_action ELSE 'keep' END AS disposition
FROM governed_rows LEFT JOIN retention_periods USING (full_table_name)
