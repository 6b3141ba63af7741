-- Receivables at each month end over the trailing three months' revenue, in days.
WITH totals AS (
    SELECT o.order_id, o.order_date,
           SUM(i.quantity * p.selling_price) * (100 - o.discount_percent) / 100 AS net
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    GROUP BY o.order_id, o.order_date, o.discount_percent),
dated AS (SELECT * FROM totals WHERE order_date IS NOT NULL AND net IS NOT NULL),
rev AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(net) AS net_revenue
        FROM dated GROUP BY 1),
paid AS (SELECT greatest(CAST(date_trunc('month', d.order_date) AS DATE),
                         CAST(date_trunc('month', p.payment_date) AS DATE)) AS month,
                SUM(p.amount_paid) AS paid
         FROM payments p JOIN dated d ON d.order_id = p.order_id
         WHERE p.payment_date IS NOT NULL GROUP BY 1),
active AS (SELECT month FROM rev UNION SELECT month FROM paid),
every AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month
          FROM active),
months AS (
    SELECT e.month, COALESCE(r.net_revenue, 0) AS net_revenue, COALESCE(p.paid, 0) AS paid
    FROM every e LEFT JOIN rev r ON r.month = e.month LEFT JOIN paid p ON p.month = e.month),
calc AS (
    SELECT month, net_revenue,
           SUM(net_revenue) OVER (ORDER BY month) - SUM(paid) OVER (ORDER BY month) AS receivables,
           (SELECT SUM(m2.net_revenue) FROM months m2
             WHERE m2.month > m.month - INTERVAL 3 MONTH AND m2.month <= m.month) AS trailing_revenue
    FROM months m)
SELECT month, CAST(net_revenue AS DOUBLE) AS net_revenue, CAST(receivables AS DOUBLE) AS receivables,
       CAST(trailing_revenue AS DOUBLE) AS trailing_revenue,
       CAST(receivables AS DOUBLE) / NULLIF(CAST(trailing_revenue AS DOUBLE), 0)
         * date_diff('day', CAST(month - INTERVAL 2 MONTH AS DATE), CAST(month + INTERVAL 1 MONTH AS DATE)) AS dso_days
FROM calc
