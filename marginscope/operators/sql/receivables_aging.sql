-- Open balances as of 2025-03-31 per customer and overdue bucket.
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
paid AS (SELECT order_id, SUM(amount_paid) AS paid FROM payments
         WHERE payment_date <= DATE '2025-03-31' GROUP BY order_id),
open_orders AS (
    SELECT t.customer_id,
           date_diff('day', t.order_date, DATE '2025-03-31') AS age,
           CAST(t.gross_revenue AS DECIMAL(18,2)) * (100 - t.discount_percent) * 0.01
             - COALESCE(p.paid, 0) AS open_amount
    FROM order_totals t LEFT JOIN paid p ON p.order_id = t.order_id
    WHERE t.order_date <= DATE '2025-03-31' AND t.customer_id IS NOT NULL
)
SELECT customer_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '91+' END AS bucket,
       COUNT(*) AS open_orders, CAST(SUM(open_amount) AS DOUBLE) AS open_amount
FROM open_orders
WHERE open_amount > 0
GROUP BY 1, 2
