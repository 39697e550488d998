-- with typed_rules
-- with viewed: customer_cells
-- with masked_cells
SELECT * EXCLUDE (intended_use) FROM (
    SELECT 'eu_detail' AS extract_name, 'analytics' AS intended_use, customer_id, NULL AS customer_name,
           seen['email'] AS email, arr
    FROM masked_cells WHERE region = 'EU'
    UNION ALL
    SELECT unnest(['support_contacts', 'marketing_contacts']), unnest(['support', 'marketing']), NULL,
           seen['customer_name'], seen['email'], NULL
    FROM masked_cells WHERE account_status = 'active'
)
WHERE intended_use NOT IN (
    SELECT unnest(uses) FROM typed_rules
    WHERE full_table_name = 'HUB.MAIN.CUSTOMERS' AND rule_type = 'prohibited_use' AND enforced)
