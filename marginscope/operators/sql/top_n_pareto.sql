-- Running share within the top twenty names.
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
by_name AS (
    SELECT c.customer_name, SUM(t.gross_revenue) AS revenue, SUM(t.total_cost) AS cost,
           SUM(t.gross_revenue) - SUM(t.total_cost) AS profit
    FROM order_totals t JOIN customers c ON c.customer_id = t.customer_id
    GROUP BY c.customer_name
),
top AS (SELECT customer_name, revenue FROM by_name
        ORDER BY revenue DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 20),
running AS (
    SELECT customer_name, revenue,
           CASE WHEN revenue IS NOT NULL THEN SUM(revenue) OVER (
               ORDER BY revenue DESC NULLS LAST, customer_name ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative_revenue,
           SUM(revenue) OVER () AS total
    FROM top)
SELECT customer_name, revenue, cumulative_revenue,
       CAST(cumulative_revenue AS DOUBLE) * 100 / NULLIF(CAST(total AS DOUBLE), 0) AS cumulative_percent
FROM running
ORDER BY revenue DESC NULLS LAST, customer_name ASC NULLS FIRST
