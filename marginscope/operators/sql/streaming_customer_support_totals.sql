-- Ticket count, support cost and last ticket date per customer.
SELECT customer_id, COUNT(*) AS ticket_count, COALESCE(SUM(resolution_cost), 0) AS total_support_cost,
       MAX(ticket_date) AS last_ticket_date
FROM support_tickets GROUP BY customer_id
