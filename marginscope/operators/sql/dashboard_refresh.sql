-- Dashboard headline figures: revenue, cost, profit and margin over all order lines.
WITH totals AS (
    SELECT SUM(i.quantity * p.selling_price) AS total_revenue,
           SUM(i.quantity * p.cost_price) AS total_cost
    FROM order_items i JOIN products p ON p.product_id = i.product_id)
SELECT total_revenue, total_cost, total_revenue - total_cost AS total_profit,
       CAST(ROUND(CAST(total_revenue - total_cost AS DECIMAL(38,10)) * 100 / NULLIF(total_revenue, 0), 2) AS DOUBLE)
         AS profit_margin
FROM totals
