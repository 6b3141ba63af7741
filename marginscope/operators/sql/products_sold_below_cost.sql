-- Products priced below cost and the loss their sales caused.
WITH units AS (
    SELECT i.product_id, SUM(i.quantity) AS units_sold
    FROM order_items i JOIN customer_orders o ON o.order_id = i.order_id
    GROUP BY i.product_id)
SELECT p.product_id, p.product_name, p.cost_price, p.selling_price,
       COALESCE(u.units_sold, 0) AS units_sold,
       COALESCE(u.units_sold, 0) * (p.cost_price - p.selling_price) AS loss
FROM products p LEFT JOIN units u ON u.product_id = p.product_id
WHERE p.selling_price < p.cost_price
