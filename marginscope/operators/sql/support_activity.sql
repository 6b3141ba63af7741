-- Tickets per customer_id.
SELECT customer_id, COUNT(*) AS ticket_count FROM support_tickets GROUP BY customer_id
