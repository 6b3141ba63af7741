-- Mean days from order to payment per customer.
SELECT o.customer_id, AVG(date_diff('day', o.order_date, p.payment_date)) AS avg_delay_days
FROM payments p JOIN customer_orders o ON o.order_id = p.order_id
GROUP BY o.customer_id
