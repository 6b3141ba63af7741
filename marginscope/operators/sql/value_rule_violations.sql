-- Rows whose values break a range rule.
SELECT 'order_items' AS table_name, 'quantity' AS column_name, order_item_id AS key_value, 'not_positive' AS rule, COUNT(*) AS row_count FROM order_items WHERE quantity IS NOT NULL AND quantity <= 0 GROUP BY order_item_id
UNION ALL
SELECT 'refunds' AS table_name, 'return_amount' AS column_name, return_id AS key_value, 'not_positive' AS rule, COUNT(*) AS row_count FROM refunds WHERE return_amount IS NOT NULL AND return_amount <= 0 GROUP BY return_id
UNION ALL
SELECT 'payments' AS table_name, 'amount_paid' AS column_name, payment_id AS key_value, 'not_positive' AS rule, COUNT(*) AS row_count FROM payments WHERE amount_paid IS NOT NULL AND amount_paid <= 0 GROUP BY payment_id
UNION ALL
SELECT 'products' AS table_name, 'cost_price' AS column_name, product_id AS key_value, 'negative' AS rule, COUNT(*) AS row_count FROM products WHERE cost_price IS NOT NULL AND cost_price < 0 GROUP BY product_id
UNION ALL
SELECT 'products' AS table_name, 'selling_price' AS column_name, product_id AS key_value, 'negative' AS rule, COUNT(*) AS row_count FROM products WHERE selling_price IS NOT NULL AND selling_price < 0 GROUP BY product_id
UNION ALL
SELECT 'support_tickets' AS table_name, 'resolution_cost' AS column_name, ticket_id AS key_value, 'negative' AS rule, COUNT(*) AS row_count FROM support_tickets WHERE resolution_cost IS NOT NULL AND resolution_cost < 0 GROUP BY ticket_id
UNION ALL
SELECT 'customer_orders' AS table_name, 'discount_percent' AS column_name, order_id AS key_value, 'out_of_range' AS rule, COUNT(*) AS row_count FROM customer_orders WHERE discount_percent IS NOT NULL AND (discount_percent < 0 OR discount_percent > 100) GROUP BY order_id
