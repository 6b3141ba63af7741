-- Non-null foreign keys whose parent row does not exist.
SELECT 'customers' AS table_name, 'region_id' AS column_name, region_id AS key_value, COUNT(*) AS row_count FROM customers WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL) GROUP BY region_id
UNION ALL
SELECT 'customer_orders' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, COUNT(*) AS row_count FROM customer_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, order_id AS key_value, COUNT(*) AS row_count FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, product_id AS key_value, COUNT(*) AS row_count FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'refunds' AS table_name, 'order_id' AS column_name, order_id AS key_value, COUNT(*) AS row_count FROM refunds WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, order_id AS key_value, COUNT(*) AS row_count FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'support_tickets' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, COUNT(*) AS row_count FROM support_tickets WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
