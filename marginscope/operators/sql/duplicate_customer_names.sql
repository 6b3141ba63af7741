-- Exact names held by two or more accounts.
SELECT customer_name, COUNT(DISTINCT customer_id) AS customer_count,
       list_sort(list_distinct(list(customer_id))) AS customer_ids
FROM customers
WHERE customer_name IS NOT NULL
GROUP BY customer_name
HAVING COUNT(DISTINCT customer_id) >= 2
