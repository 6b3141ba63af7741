-- Share of each customer's orders paid in full within 30 days.
WITH totals AS (
    SELECT o.order_id, o.customer_id, o.order_date,
           CAST(SUM(i.quantity * p.selling_price) AS DECIMAL(18,2)) * (100 - o.discount_percent) * 0.01 AS net
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    GROUP BY o.order_id, o.customer_id, o.order_date, o.discount_percent),
judged AS (SELECT * FROM totals WHERE customer_id IS NOT NULL AND net IS NOT NULL),
paid AS (
    SELECT j.order_id, SUM(p.amount_paid) AS paid
    FROM judged j JOIN payments p ON p.order_id = j.order_id
    WHERE p.payment_date <= j.order_date + INTERVAL 30 DAY
    GROUP BY 1)
SELECT j.customer_id, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE COALESCE(p.paid, 0) >= j.net) AS paid_on_time,
       CAST(COUNT(*) FILTER (WHERE COALESCE(p.paid, 0) >= j.net) AS DOUBLE) / COUNT(*) AS reliability
FROM judged j LEFT JOIN paid p ON p.order_id = j.order_id
GROUP BY j.customer_id
