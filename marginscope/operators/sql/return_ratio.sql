-- Refund rows per distinct order per customer.
SELECT o.customer_id,
       CAST((SELECT COUNT(*) FROM refunds r WHERE r.order_id IN
              (SELECT order_id FROM customer_orders o2 WHERE o2.customer_id IS NOT DISTINCT FROM o.customer_id)) AS DOUBLE)
         / COUNT(DISTINCT o.order_id) AS return_ratio
FROM customer_orders o
GROUP BY o.customer_id
