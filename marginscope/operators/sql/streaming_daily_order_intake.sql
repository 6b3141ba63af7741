-- Orders, buyers and discount counts per order date.
SELECT order_date, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) FILTER (WHERE discount_percent > 0) AS discounted_orders,
       COUNT(*) FILTER (WHERE discount_percent IS NULL) AS unknown_discount
FROM customer_orders WHERE order_date IS NOT NULL GROUP BY order_date
