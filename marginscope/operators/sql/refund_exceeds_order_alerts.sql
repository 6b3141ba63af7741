-- Orders whose refunds exceed their net revenue.
WITH order_totals AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.discount_percent,
           SUM(i.quantity * p.selling_price) AS gross_revenue,
           SUM(i.quantity * p.cost_price) AS total_cost,
           COUNT(*) AS line_count
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    GROUP BY o.order_id, o.customer_id, o.order_date, o.discount_percent
),
returns AS (SELECT order_id, SUM(return_amount) AS total_returns FROM refunds GROUP BY order_id)
SELECT t.order_id, t.customer_id, CAST((CAST(t.gross_revenue AS DECIMAL(18,2)) * (100 - t.discount_percent) * 0.01) AS DOUBLE) AS net_revenue, r.total_returns
FROM order_totals t JOIN returns r ON r.order_id = t.order_id
WHERE t.discount_percent IS NOT NULL AND r.total_returns > CAST((CAST(t.gross_revenue AS DECIMAL(18,2)) * (100 - t.discount_percent) * 0.01) AS DOUBLE)
