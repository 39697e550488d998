SELECT *, 'HUB.MAIN.SUPPORT_TICKETS' AS full_table_name, unnest(['CARE_AGENT', 'CARE_LEAD']) AS actor_role,
       MAP {'ticket_id': ticket_id, 'priority': priority, 'region': region, 'ticket_text': ticket_text} AS cells
FROM support_tickets
