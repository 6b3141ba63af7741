-- The ten least profitable names, worst first.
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
)
SELECT * FROM (
    SELECT * FROM by_name ORDER BY profit ASC NULLS FIRST, customer_name DESC NULLS LAST LIMIT 10)
ORDER BY profit ASC NULLS LAST, customer_name DESC NULLS LAST
