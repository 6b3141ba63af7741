-- Lines, units, revenue and cost per known product.
SELECT p.product_id, COUNT(*) AS line_count, SUM(i.quantity) AS units,
       SUM(i.quantity * p.selling_price) AS revenue, SUM(i.quantity * p.cost_price) AS cost
FROM order_items i JOIN products p ON p.product_id = i.product_id
GROUP BY p.product_id
