-- Rows read, identical repeats dropped, rows kept and rows set aside, per table.
SELECT 'regions' AS table_name,
       (SELECT COUNT(*) FROM regions) AS rows_read,
       (SELECT COUNT(*) FROM regions) - (SELECT COUNT(*) FROM (SELECT DISTINCT region_id, region_name FROM regions)) AS repeats_dropped,
       (SELECT COUNT(*) FROM (SELECT DISTINCT region_id, region_name FROM regions) x
         WHERE x.region_id IS NOT NULL
           AND x.region_id NOT IN (SELECT region_id FROM (SELECT DISTINCT region_id, region_name FROM regions) GROUP BY region_id HAVING COUNT(*) > 1)
           AND NOT (FALSE)) AS rows_kept,
       (SELECT COUNT(*) FROM (SELECT DISTINCT region_id, region_name FROM regions) x
         WHERE x.region_id IS NULL
           OR x.region_id IN (SELECT region_id FROM (SELECT DISTINCT region_id, region_name FROM regions) GROUP BY region_id HAVING COUNT(*) > 1)
           OR (FALSE)) AS rows_quarantined
UNION ALL
SELECT 'customers' AS table_name,
       (SELECT COUNT(*) FROM customers) AS rows_read,
       (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, customer_name, region_id, join_date FROM customers)) AS repeats_dropped,
       (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, customer_name, region_id, join_date FROM customers) x
         WHERE x.customer_id IS NOT NULL
           AND x.customer_id NOT IN (SELECT customer_id FROM (SELECT DISTINCT customer_id, customer_name, region_id, join_date FROM customers) GROUP BY customer_id HAVING COUNT(*) > 1)
           AND NOT ((x.region_id IS NOT NULL AND x.region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)))) AS rows_kept,
       (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, customer_name, region_id, join_date FROM customers) x
         WHERE x.customer_id IS NULL
           OR x.customer_id IN (SELECT customer_id FROM (SELECT DISTINCT customer_id, customer_name, region_id, join_date FROM customers) GROUP BY customer_id HAVING COUNT(*) > 1)
           OR ((x.region_id IS NOT NULL AND x.region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)))) AS rows_quarantined
UNION ALL
SELECT 'products' AS table_name,
       (SELECT COUNT(*) FROM products) AS rows_read,
       (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name, cost_price, selling_price FROM products)) AS repeats_dropped,
       (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name, cost_price, selling_price FROM products) x
         WHERE x.product_id IS NOT NULL
           AND x.product_id NOT IN (SELECT product_id FROM (SELECT DISTINCT product_id, product_name, cost_price, selling_price FROM products) GROUP BY product_id HAVING COUNT(*) > 1)
           AND NOT (FALSE)) AS rows_kept,
       (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name, cost_price, selling_price FROM products) x
         WHERE x.product_id IS NULL
           OR x.product_id IN (SELECT product_id FROM (SELECT DISTINCT product_id, product_name, cost_price, selling_price FROM products) GROUP BY product_id HAVING COUNT(*) > 1)
           OR (FALSE)) AS rows_quarantined
UNION ALL
SELECT 'customer_orders' AS table_name,
       (SELECT COUNT(*) FROM customer_orders) AS rows_read,
       (SELECT COUNT(*) FROM customer_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, order_date, discount_percent FROM customer_orders)) AS repeats_dropped,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, order_date, discount_percent FROM customer_orders) x
         WHERE x.order_id IS NOT NULL
           AND x.order_id NOT IN (SELECT order_id FROM (SELECT DISTINCT order_id, customer_id, order_date, discount_percent FROM customer_orders) GROUP BY order_id HAVING COUNT(*) > 1)
           AND NOT ((x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)))) AS rows_kept,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, order_date, discount_percent FROM customer_orders) x
         WHERE x.order_id IS NULL
           OR x.order_id IN (SELECT order_id FROM (SELECT DISTINCT order_id, customer_id, order_date, discount_percent FROM customer_orders) GROUP BY order_id HAVING COUNT(*) > 1)
           OR ((x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)))) AS rows_quarantined
UNION ALL
SELECT 'order_items' AS table_name,
       (SELECT COUNT(*) FROM order_items) AS rows_read,
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items)) AS repeats_dropped,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items) x
         WHERE x.order_item_id IS NOT NULL
           AND x.order_item_id NOT IN (SELECT order_item_id FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items) GROUP BY order_item_id HAVING COUNT(*) > 1)
           AND NOT ((x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)) OR (x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)))) AS rows_kept,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items) x
         WHERE x.order_item_id IS NULL
           OR x.order_item_id IN (SELECT order_item_id FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items) GROUP BY order_item_id HAVING COUNT(*) > 1)
           OR ((x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)) OR (x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)))) AS rows_quarantined
UNION ALL
SELECT 'refunds' AS table_name,
       (SELECT COUNT(*) FROM refunds) AS rows_read,
       (SELECT COUNT(*) FROM refunds) - (SELECT COUNT(*) FROM (SELECT DISTINCT return_id, order_id, return_amount FROM refunds)) AS repeats_dropped,
       (SELECT COUNT(*) FROM (SELECT DISTINCT return_id, order_id, return_amount FROM refunds) x
         WHERE x.return_id IS NOT NULL
           AND x.return_id NOT IN (SELECT return_id FROM (SELECT DISTINCT return_id, order_id, return_amount FROM refunds) GROUP BY return_id HAVING COUNT(*) > 1)
           AND NOT ((x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)))) AS rows_kept,
       (SELECT COUNT(*) FROM (SELECT DISTINCT return_id, order_id, return_amount FROM refunds) x
         WHERE x.return_id IS NULL
           OR x.return_id IN (SELECT return_id FROM (SELECT DISTINCT return_id, order_id, return_amount FROM refunds) GROUP BY return_id HAVING COUNT(*) > 1)
           OR ((x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)))) AS rows_quarantined
UNION ALL
SELECT 'payments' AS table_name,
       (SELECT COUNT(*) FROM payments) AS rows_read,
       (SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT payment_id, order_id, payment_date, amount_paid FROM payments)) AS repeats_dropped,
       (SELECT COUNT(*) FROM (SELECT DISTINCT payment_id, order_id, payment_date, amount_paid FROM payments) x
         WHERE x.payment_id IS NOT NULL
           AND x.payment_id NOT IN (SELECT payment_id FROM (SELECT DISTINCT payment_id, order_id, payment_date, amount_paid FROM payments) GROUP BY payment_id HAVING COUNT(*) > 1)
           AND NOT ((x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)))) AS rows_kept,
       (SELECT COUNT(*) FROM (SELECT DISTINCT payment_id, order_id, payment_date, amount_paid FROM payments) x
         WHERE x.payment_id IS NULL
           OR x.payment_id IN (SELECT payment_id FROM (SELECT DISTINCT payment_id, order_id, payment_date, amount_paid FROM payments) GROUP BY payment_id HAVING COUNT(*) > 1)
           OR ((x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)))) AS rows_quarantined
UNION ALL
SELECT 'support_tickets' AS table_name,
       (SELECT COUNT(*) FROM support_tickets) AS rows_read,
       (SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT ticket_id, customer_id, ticket_date, resolution_cost FROM support_tickets)) AS repeats_dropped,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ticket_id, customer_id, ticket_date, resolution_cost FROM support_tickets) x
         WHERE x.ticket_id IS NOT NULL
           AND x.ticket_id NOT IN (SELECT ticket_id FROM (SELECT DISTINCT ticket_id, customer_id, ticket_date, resolution_cost FROM support_tickets) GROUP BY ticket_id HAVING COUNT(*) > 1)
           AND NOT ((x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)))) AS rows_kept,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ticket_id, customer_id, ticket_date, resolution_cost FROM support_tickets) x
         WHERE x.ticket_id IS NULL
           OR x.ticket_id IN (SELECT ticket_id FROM (SELECT DISTINCT ticket_id, customer_id, ticket_date, resolution_cost FROM support_tickets) GROUP BY ticket_id HAVING COUNT(*) > 1)
           OR ((x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)))) AS rows_quarantined
