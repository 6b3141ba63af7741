-- Orders, revenue given away and refund frequency per discount rate.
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
refund_rows AS (SELECT order_id, COUNT(*) AS n, SUM(return_amount) AS amount FROM refunds GROUP BY order_id)
SELECT t.discount_percent, COUNT(*) AS order_count, SUM(t.gross_revenue) AS gross_revenue,
       CAST(SUM(CAST(t.gross_revenue AS DECIMAL(18,2)) * t.discount_percent * 0.01) AS DOUBLE) AS discount_amount,
       COUNT(r.n) AS refunded_orders, CAST(COUNT(r.n) AS DOUBLE) / COUNT(*) AS refund_rate,
       COALESCE(SUM(r.amount), 0) AS refunds
FROM order_totals t LEFT JOIN refund_rows r ON r.order_id = t.order_id
GROUP BY t.discount_percent
