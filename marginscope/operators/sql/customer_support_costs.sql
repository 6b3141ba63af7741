-- Support cost summed per customer_id as recorded.
SELECT customer_id, COALESCE(SUM(resolution_cost), 0) AS total_support_cost
FROM support_tickets
GROUP BY customer_id
