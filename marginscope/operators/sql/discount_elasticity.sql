-- Each discount rate against the nearest lower one that at least 1% of orders have.
WITH totals AS (
    SELECT o.order_id, o.discount_percent AS rate,
           SUM(i.quantity * p.selling_price) AS gross,
           SUM(i.quantity * p.selling_price) * (100 - o.discount_percent) * 0.01
             - SUM(i.quantity * p.cost_price) AS before_refunds
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    WHERE o.discount_percent IS NOT NULL
    GROUP BY o.order_id, o.discount_percent),
returns AS (SELECT order_id, COALESCE(SUM(return_amount), 0) AS refunds FROM refunds GROUP BY 1),
rates AS (
    SELECT t.rate, COUNT(*) AS order_count,
           CAST(SUM(t.gross) AS DOUBLE) / COUNT(t.gross) AS avg_order_value,
           COUNT(r.order_id)::DOUBLE / COUNT(*) AS refund_rate,
           CAST(SUM(t.before_refunds - COALESCE(r.refunds, 0)) AS DOUBLE) / COUNT(t.before_refunds)
             AS avg_net_profit
    FROM totals t LEFT JOIN returns r ON r.order_id = t.order_id
    GROUP BY 1),
bases AS (
    SELECT r.rate, (SELECT MAX(b.rate) FROM rates b WHERE b.rate < r.rate
                     AND b.order_count >= 0.01 * (SELECT SUM(order_count) FROM rates)) AS base_rate
    FROM rates r),
compared AS (
    SELECT r.*, b.base_rate, r.avg_order_value / NULLIF(o.avg_order_value, 0) - 1 AS value_change,
           o.refund_rate AS base_refund_rate, o.avg_net_profit AS base_profit,
           (100 - r.rate::DOUBLE) / NULLIF(100 - b.base_rate::DOUBLE, 0) - 1 AS price_change
    FROM rates r JOIN bases b ON b.rate = r.rate LEFT JOIN rates o ON o.rate = b.base_rate)
SELECT rate AS discount_percent, base_rate AS base_discount_percent, order_count, avg_order_value,
       refund_rate, avg_net_profit, value_change AS order_value_change,
       refund_rate - base_refund_rate AS refund_rate_change,
       avg_net_profit - base_profit AS net_profit_change,
       value_change / NULLIF(price_change, 0) AS elasticity
FROM compared
