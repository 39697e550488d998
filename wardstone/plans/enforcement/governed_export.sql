-- with export_outcomes
SELECT export_id, export_batch_id, destination_system, outcome, anonymized,
       CASE WHEN outcome <> 'released' OR customer_name IS NULL THEN NULL
            WHEN anonymized THEN '[REDACTED]' ELSE customer_name END AS customer_name,
       CASE WHEN outcome <> 'released' THEN NULL
            WHEN anonymized THEN mailbox[1] || repeat('*', length(mailbox[2:])) || email[length(mailbox) + 1:]
            ELSE email END AS email
FROM (SELECT *, regexp_replace(email, '@[^@]*$', '') AS mailbox FROM export_outcomes)
