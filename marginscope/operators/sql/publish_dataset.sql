-- Per-table key report of a publish: written only when no table breaks a key.
WITH report AS (
SELECT 'regions' AS table_name,
       (SELECT COUNT(*) FROM regions) AS row_count,
       (SELECT COUNT(*) FROM regions x WHERE x.region_id IS NULL OR x.region_id IN (SELECT region_id FROM regions GROUP BY region_id HAVING COUNT(*) > 1)) AS pk_violations,
       (SELECT COUNT(*) FROM regions x WHERE FALSE) AS fk_violations
UNION ALL
SELECT 'customers' AS table_name,
       (SELECT COUNT(*) FROM customers) AS row_count,
       (SELECT COUNT(*) FROM customers x WHERE x.customer_id IS NULL OR x.customer_id IN (SELECT customer_id FROM customers GROUP BY customer_id HAVING COUNT(*) > 1)) AS pk_violations,
       (SELECT COUNT(*) FROM customers x WHERE (x.region_id IS NOT NULL AND x.region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL))) AS fk_violations
UNION ALL
SELECT 'products' AS table_name,
       (SELECT COUNT(*) FROM products) AS row_count,
       (SELECT COUNT(*) FROM products x WHERE x.product_id IS NULL OR x.product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING COUNT(*) > 1)) AS pk_violations,
       (SELECT COUNT(*) FROM products x WHERE FALSE) AS fk_violations
UNION ALL
SELECT 'customer_orders' AS table_name,
       (SELECT COUNT(*) FROM customer_orders) AS row_count,
       (SELECT COUNT(*) FROM customer_orders x WHERE x.order_id IS NULL OR x.order_id IN (SELECT order_id FROM customer_orders GROUP BY order_id HAVING COUNT(*) > 1)) AS pk_violations,
       (SELECT COUNT(*) FROM customer_orders x WHERE (x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))) AS fk_violations
UNION ALL
SELECT 'order_items' AS table_name,
       (SELECT COUNT(*) FROM order_items) AS row_count,
       (SELECT COUNT(*) FROM order_items x WHERE x.order_item_id IS NULL OR x.order_item_id IN (SELECT order_item_id FROM order_items GROUP BY order_item_id HAVING COUNT(*) > 1)) AS pk_violations,
       (SELECT COUNT(*) FROM order_items x WHERE (x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)) OR (x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))) AS fk_violations
UNION ALL
SELECT 'refunds' AS table_name,
       (SELECT COUNT(*) FROM refunds) AS row_count,
       (SELECT COUNT(*) FROM refunds x WHERE x.return_id IS NULL OR x.return_id IN (SELECT return_id FROM refunds GROUP BY return_id HAVING COUNT(*) > 1)) AS pk_violations,
       (SELECT COUNT(*) FROM refunds x WHERE (x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL))) AS fk_violations
UNION ALL
SELECT 'payments' AS table_name,
       (SELECT COUNT(*) FROM payments) AS row_count,
       (SELECT COUNT(*) FROM payments x WHERE x.payment_id IS NULL OR x.payment_id IN (SELECT payment_id FROM payments GROUP BY payment_id HAVING COUNT(*) > 1)) AS pk_violations,
       (SELECT COUNT(*) FROM payments x WHERE (x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL))) AS fk_violations
UNION ALL
SELECT 'support_tickets' AS table_name,
       (SELECT COUNT(*) FROM support_tickets) AS row_count,
       (SELECT COUNT(*) FROM support_tickets x WHERE x.ticket_id IS NULL OR x.ticket_id IN (SELECT ticket_id FROM support_tickets GROUP BY ticket_id HAVING COUNT(*) > 1)) AS pk_violations,
       (SELECT COUNT(*) FROM support_tickets x WHERE (x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))) AS fk_violations
)
SELECT table_name, row_count, pk_violations, fk_violations,
       (SELECT SUM(pk_violations) + SUM(fk_violations) = 0 FROM report) AS written
FROM report
