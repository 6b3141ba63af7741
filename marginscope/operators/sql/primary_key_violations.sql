-- Primary key values that are null or held by more than one row.
SELECT 'regions' AS table_name, region_id AS key_value, COUNT(*) AS row_count FROM regions GROUP BY region_id HAVING region_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key_value, COUNT(*) AS row_count FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, COUNT(*) AS row_count FROM products GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'customer_orders' AS table_name, order_id AS key_value, COUNT(*) AS row_count FROM customer_orders GROUP BY order_id HAVING order_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS key_value, COUNT(*) AS row_count FROM order_items GROUP BY order_item_id HAVING order_item_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'refunds' AS table_name, return_id AS key_value, COUNT(*) AS row_count FROM refunds GROUP BY return_id HAVING return_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'payments' AS table_name, payment_id AS key_value, COUNT(*) AS row_count FROM payments GROUP BY payment_id HAVING payment_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'support_tickets' AS table_name, ticket_id AS key_value, COUNT(*) AS row_count FROM support_tickets GROUP BY ticket_id HAVING ticket_id IS NULL OR COUNT(*) > 1
