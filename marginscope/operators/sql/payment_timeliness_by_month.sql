-- Payments per order month by timeliness.
WITH d AS (
    SELECT date_trunc('month', o.order_date) AS order_month,
           date_diff('day', o.order_date, p.payment_date) AS delay
    FROM payments p JOIN customer_orders o ON o.order_id = p.order_id
    WHERE p.payment_date IS NOT NULL AND o.order_date IS NOT NULL)
SELECT CAST(order_month AS DATE) AS order_month, COUNT(*) AS payments,
       COUNT(*) FILTER (WHERE delay < 0) AS early,
       COUNT(*) FILTER (WHERE delay BETWEEN 0 AND 30) AS on_time,
       COUNT(*) FILTER (WHERE delay BETWEEN 31 AND 90) AS late,
       COUNT(*) FILTER (WHERE delay > 90) AS very_late
FROM d GROUP BY 1
