-- Revenue and active customers by join-month cohort and order month.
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
SELECT CAST(date_trunc('month', c.join_date) AS DATE) AS cohort_month,
       CAST(date_trunc('month', t.order_date) AS DATE) AS order_month,
       COUNT(DISTINCT t.customer_id) AS active_customers, SUM(t.gross_revenue) AS revenue
FROM order_totals t JOIN customers c ON c.customer_id = t.customer_id
WHERE c.join_date IS NOT NULL AND t.order_date IS NOT NULL
GROUP BY 1, 2
