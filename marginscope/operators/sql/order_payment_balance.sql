-- Net revenue against cash received, per order header.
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
paid AS (SELECT order_id, COALESCE(SUM(amount_paid), 0) AS amount_paid, COUNT(*) AS payment_count
         FROM payments GROUP BY order_id)
SELECT o.order_id, o.customer_id,
       CAST(CAST(t.gross_revenue AS DECIMAL(18,2)) * (100 - o.discount_percent) * 0.01 AS DOUBLE) AS net_revenue,
       COALESCE(p.amount_paid, 0) AS amount_paid,
       COALESCE(p.payment_count, 0) AS payment_count,
       CAST(CAST(t.gross_revenue AS DECIMAL(18,2)) * (100 - o.discount_percent) * 0.01
            - COALESCE(p.amount_paid, 0) AS DOUBLE) AS balance
FROM customer_orders o
LEFT JOIN order_totals t ON t.order_id = o.order_id
LEFT JOIN paid p ON p.order_id = o.order_id
