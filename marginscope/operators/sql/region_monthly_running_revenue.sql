-- Monthly revenue per region with its running total.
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
monthly AS (
    SELECT rg.region_id, CAST(date_trunc('month', t.order_date) AS DATE) AS order_month,
           SUM(t.gross_revenue) AS revenue
    FROM order_totals t
    LEFT JOIN customers c ON c.customer_id = t.customer_id
    LEFT JOIN regions rg ON rg.region_id = c.region_id
    WHERE t.order_date IS NOT NULL
    GROUP BY 1, 2)
SELECT region_id, order_month, revenue,
       SUM(revenue) OVER (PARTITION BY region_id ORDER BY order_month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM monthly
