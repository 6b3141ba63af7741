-- Undiscounted revenue and cost per customer_id on orders, known or not.
WITH order_totals AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.discount_percent,
           SUM(i.quantity * p.selling_price) AS gross_revenue,
           SUM(i.quantity * p.cost_price) AS total_cost,
           COUNT(*) AS line_count
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    GROUP BY o.order_id, o.customer_id, o.order_date, o.discount_percent
)
SELECT customer_id, SUM(gross_revenue) AS revenue, SUM(total_cost) AS cost
FROM order_totals GROUP BY customer_id
