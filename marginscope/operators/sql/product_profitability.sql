-- Units, revenue, cost, profit and margin per product.
SELECT p.product_id, p.product_name, COUNT(*) AS line_count, SUM(i.quantity) AS units,
       SUM(i.quantity * p.selling_price) AS revenue, SUM(i.quantity * p.cost_price) AS cost,
       SUM(i.quantity * p.selling_price) - SUM(i.quantity * p.cost_price) AS profit,
       CAST(SUM(i.quantity * p.selling_price) - SUM(i.quantity * p.cost_price) AS DOUBLE) * 100
         / NULLIF(CAST(SUM(i.quantity * p.selling_price) AS DOUBLE), 0) AS margin_percent
FROM order_items i
JOIN products p ON p.product_id = i.product_id
JOIN customer_orders o ON o.order_id = i.order_id
GROUP BY p.product_id, p.product_name
