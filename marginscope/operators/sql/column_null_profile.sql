-- Nulls per column of every table.
SELECT 'regions' AS table_name, 'region_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(region_id) AS null_count FROM regions
UNION ALL
SELECT 'regions' AS table_name, 'region_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(region_name) AS null_count FROM regions
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(customer_id) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(customer_name) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'region_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(region_id) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'join_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(join_date) AS null_count FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(product_id) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(product_name) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'cost_price' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(cost_price) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'selling_price' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(selling_price) AS null_count FROM products
UNION ALL
SELECT 'customer_orders' AS table_name, 'order_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(order_id) AS null_count FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(customer_id) AS null_count FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'order_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(order_date) AS null_count FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'discount_percent' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(discount_percent) AS null_count FROM customer_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(order_item_id) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(order_id) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(product_id) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(quantity) AS null_count FROM order_items
UNION ALL
SELECT 'refunds' AS table_name, 'return_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(return_id) AS null_count FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'order_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(order_id) AS null_count FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'return_amount' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(return_amount) AS null_count FROM refunds
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(payment_id) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(order_id) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(payment_date) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount_paid' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(amount_paid) AS null_count FROM payments
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(ticket_id) AS null_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(customer_id) AS null_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(ticket_date) AS null_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'resolution_cost' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(resolution_cost) AS null_count FROM support_tickets
