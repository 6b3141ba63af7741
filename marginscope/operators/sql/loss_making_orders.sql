-- Orders whose true profit is negative.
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
returns AS (SELECT order_id, SUM(return_amount) AS total_returns FROM refunds GROUP BY order_id),
support AS (SELECT customer_id, SUM(resolution_cost) AS support_cost FROM support_tickets GROUP BY customer_id),
profit AS (
    SELECT t.order_id, t.customer_id,
           (CAST(t.gross_revenue AS DECIMAL(18,2)) * (100 - t.discount_percent) * 0.01) AS net_dec,
           t.total_cost,
           COALESCE(r.total_returns, 0) AS returns,
           COALESCE(CAST(s.support_cost AS DOUBLE), 0) / 10 AS allocated_support_cost
    FROM order_totals t
    LEFT JOIN returns r ON r.order_id = t.order_id
    LEFT JOIN support s ON s.customer_id = t.customer_id
)
SELECT order_id, customer_id, true_profit FROM (
    SELECT order_id, customer_id,
           CAST(net_dec - total_cost - returns AS DOUBLE) - allocated_support_cost AS true_profit
    FROM profit)
WHERE true_profit < 0
