-- The five customers with the smallest id.
SELECT * FROM customers ORDER BY customer_id LIMIT 5
