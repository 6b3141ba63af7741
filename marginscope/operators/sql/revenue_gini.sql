-- Gini coefficient of revenue across known customers (pairwise definition).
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
revenue AS (
    SELECT t.customer_id, SUM(t.gross_revenue) AS revenue
    FROM order_totals t
    WHERE t.customer_id IN (SELECT customer_id FROM customers)
    GROUP BY t.customer_id
),
known AS (SELECT CAST(revenue AS DOUBLE) AS x FROM revenue WHERE revenue IS NOT NULL),
stats AS (SELECT COUNT(*) AS n, AVG(x) AS m FROM known)
SELECT n AS customers, m AS mean_revenue,
       CASE WHEN n > 0 AND m <> 0 THEN
         (SELECT SUM(ABS(a.x - b.x)) FROM known a, known b) / (2.0 * n * n * m) END AS gini
FROM stats
