-- Net profit of each customer over the next three years at the pace so far.
WITH totals AS (
    SELECT o.order_id, o.customer_id, o.order_date,
           SUM(i.quantity * p.selling_price) * (100 - o.discount_percent) * 0.01 AS net,
           SUM(i.quantity * p.cost_price) AS cost
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    WHERE o.customer_id IS NOT NULL AND o.order_date < DATE '2025-01-01'
    GROUP BY o.order_id, o.customer_id, o.order_date, o.discount_percent),
returns AS (SELECT order_id, COALESCE(SUM(return_amount), 0) AS refunds FROM refunds GROUP BY 1),
per_customer AS (
    SELECT t.customer_id, COUNT(*) AS order_count,
           CAST(SUM(t.net) - SUM(t.cost) - COALESCE(SUM(r.refunds), 0) AS DOUBLE) AS net_profit,
           greatest(date_diff('day', MIN(t.order_date), DATE '2025-01-01'), 365) AS tenure_days
    FROM totals t LEFT JOIN returns r ON r.order_id = t.order_id
    GROUP BY 1)
SELECT customer_id, order_count, net_profit, tenure_days,
       order_count * 365.0::DOUBLE / tenure_days AS orders_per_year,
       net_profit / order_count AS profit_per_order,
       order_count * 365.0::DOUBLE / tenure_days * net_profit / order_count * 3 AS lifetime_value
FROM per_customer
