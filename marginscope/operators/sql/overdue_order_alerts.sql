SELECT o.order_id, o.customer_id, o.order_date, o.order_date + 31 AS overdue_since
FROM customer_orders o
WHERE o.order_date + 30 < (SELECT max(payment_date) FROM payments)
    AND NOT EXISTS (
        SELECT * FROM payments p
        WHERE p.order_id = o.order_id AND (p.payment_date IS NULL OR p.payment_date <= o.order_date + 30)
    )
