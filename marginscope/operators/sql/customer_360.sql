-- One profile row per customer.
WITH gross AS (
    SELECT i.order_id, SUM(i.quantity * p.selling_price) AS gross_revenue
    FROM order_items i JOIN products p ON p.product_id = i.product_id GROUP BY i.order_id),
returns AS (SELECT order_id, SUM(return_amount) AS total_returns FROM refunds GROUP BY order_id),
paid AS (SELECT order_id, SUM(amount_paid) AS amount_paid FROM payments GROUP BY order_id),
activity AS (
    SELECT o.customer_id, COUNT(*) AS order_count, MIN(o.order_date) AS first_order_date,
           MAX(o.order_date) AS last_order_date,
           COALESCE(SUM(g.gross_revenue), 0) AS gross_revenue,
           COALESCE(SUM(r.total_returns), 0) AS total_returns,
           COALESCE(SUM(p.amount_paid), 0) AS amount_paid
    FROM customer_orders o
    LEFT JOIN gross g ON g.order_id = o.order_id
    LEFT JOIN returns r ON r.order_id = o.order_id
    LEFT JOIN paid p ON p.order_id = o.order_id
    GROUP BY o.customer_id),
support AS (SELECT customer_id, COUNT(*) AS ticket_count, SUM(resolution_cost) AS support_cost
            FROM support_tickets GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, rg.region_name, c.join_date,
       COALESCE(a.order_count, 0) AS order_count, a.first_order_date, a.last_order_date,
       COALESCE(a.gross_revenue, 0) AS gross_revenue, COALESCE(a.total_returns, 0) AS total_returns,
       COALESCE(a.amount_paid, 0) AS amount_paid, COALESCE(s.ticket_count, 0) AS ticket_count,
       COALESCE(s.support_cost, 0) AS support_cost
FROM customers c
LEFT JOIN regions rg ON rg.region_id = c.region_id
LEFT JOIN activity a ON a.customer_id = c.customer_id
LEFT JOIN support s ON s.customer_id = c.customer_id
