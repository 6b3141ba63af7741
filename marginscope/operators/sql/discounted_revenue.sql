-- Gross revenue net of the order's discount; a null discount gives null.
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
SELECT order_id, customer_id, gross_revenue, total_cost, CAST((CAST(gross_revenue AS DECIMAL(18,2)) * (100 - discount_percent) * 0.01) AS DOUBLE) AS net_revenue
FROM order_totals
