-- with viewed: ticket_cells
-- with masked_cells
SELECT actor_role, seen['ticket_id'] AS ticket_id, customer_id, seen['priority'] AS priority, created_at,
       closed_at, seen['region'] AS region, seen['ticket_text'] AS ticket_text
FROM masked_cells
