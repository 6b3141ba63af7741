-- One wide row per order header.
WITH lines AS (
    SELECT i.order_id, COUNT(*) AS line_count,
           SUM(i.quantity * p.selling_price) AS gross_revenue,
           SUM(i.quantity * p.cost_price) AS total_cost
    FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
    GROUP BY i.order_id),
returns AS (SELECT order_id, COALESCE(SUM(return_amount), 0) AS total_returns FROM refunds GROUP BY order_id),
paid AS (SELECT order_id, COALESCE(SUM(amount_paid), 0) AS amount_paid FROM payments GROUP BY order_id)
SELECT o.order_id, o.customer_id, c.customer_name, r.region_name, o.order_date, o.discount_percent,
       COALESCE(l.line_count, 0) AS line_count, l.gross_revenue, l.total_cost,
       CAST(CAST(l.gross_revenue AS DECIMAL(18,2)) * (100 - o.discount_percent) * 0.01 AS DOUBLE) AS net_revenue,
       COALESCE(rt.total_returns, 0) AS total_returns, COALESCE(pd.amount_paid, 0) AS amount_paid
FROM customer_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN regions r ON r.region_id = c.region_id
LEFT JOIN lines l ON l.order_id = o.order_id
LEFT JOIN returns rt ON rt.order_id = o.order_id
LEFT JOIN paid pd ON pd.order_id = o.order_id
