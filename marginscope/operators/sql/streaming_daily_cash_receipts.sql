-- Daily payment rows, cash received and distinct orders paid.
SELECT payment_date, COUNT(*) AS payment_rows, COALESCE(SUM(amount_paid), 0) AS amount_received,
       COUNT(DISTINCT order_id) AS orders_paid
FROM payments WHERE payment_date IS NOT NULL GROUP BY payment_date
