-- Whole rows present two or more times.
SELECT 'regions' AS table_name, region_id AS key_value, COUNT(*) AS copies FROM regions GROUP BY region_id, region_name HAVING COUNT(*) >= 2
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key_value, COUNT(*) AS copies FROM customers GROUP BY customer_id, customer_name, region_id, join_date HAVING COUNT(*) >= 2
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, COUNT(*) AS copies FROM products GROUP BY product_id, product_name, cost_price, selling_price HAVING COUNT(*) >= 2
UNION ALL
SELECT 'customer_orders' AS table_name, order_id AS key_value, COUNT(*) AS copies FROM customer_orders GROUP BY order_id, customer_id, order_date, discount_percent HAVING COUNT(*) >= 2
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS key_value, COUNT(*) AS copies FROM order_items GROUP BY order_item_id, order_id, product_id, quantity HAVING COUNT(*) >= 2
UNION ALL
SELECT 'refunds' AS table_name, return_id AS key_value, COUNT(*) AS copies FROM refunds GROUP BY return_id, order_id, return_amount HAVING COUNT(*) >= 2
UNION ALL
SELECT 'payments' AS table_name, payment_id AS key_value, COUNT(*) AS copies FROM payments GROUP BY payment_id, order_id, payment_date, amount_paid HAVING COUNT(*) >= 2
UNION ALL
SELECT 'support_tickets' AS table_name, ticket_id AS key_value, COUNT(*) AS copies FROM support_tickets GROUP BY ticket_id, customer_id, ticket_date, resolution_cost HAVING COUNT(*) >= 2
