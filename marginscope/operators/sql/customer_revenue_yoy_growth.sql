-- Yearly revenue per customer with the change from the year before.
WITH order_totals AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.discount_percent,
           SUM(i.quantity * p.selling_price) AS gross_revenue,
           SUM(i.quantity * p.cost_price) AS total_cost,
           COUNT(*) AS line_count
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    GROUP BY o.order_id, o.customer_id, o.order_date, o.discount_percent
),
yearly AS (
    SELECT customer_id, CAST(year(order_date) AS INTEGER) AS order_year, SUM(gross_revenue) AS revenue
    FROM order_totals WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.customer_id, y.order_year, y.revenue, p.revenue AS prev_revenue,
       CAST(y.revenue - p.revenue AS DOUBLE) * 100 / NULLIF(CAST(p.revenue AS DOUBLE), 0) AS growth_percent
FROM yearly y LEFT JOIN yearly p ON p.customer_id = y.customer_id AND p.order_year = y.order_year - 1
