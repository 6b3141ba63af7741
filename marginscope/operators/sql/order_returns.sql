-- Refunds summed per order_id as recorded.
SELECT order_id, COALESCE(SUM(return_amount), 0) AS total_returns
FROM refunds
GROUP BY order_id
