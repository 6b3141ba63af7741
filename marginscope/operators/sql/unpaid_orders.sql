-- Orders with no payment row.
SELECT o.order_id, o.customer_id, o.order_date
FROM customer_orders o
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
