-- Tickets, customers and cost per ticket month.
SELECT CAST(date_trunc('month', ticket_date) AS DATE) AS ticket_month, COUNT(*) AS ticket_count,
       COUNT(DISTINCT customer_id) AS customers, COALESCE(SUM(resolution_cost), 0) AS total_cost,
       AVG(resolution_cost) AS avg_cost
FROM support_tickets GROUP BY 1
