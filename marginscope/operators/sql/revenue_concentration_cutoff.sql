-- How few customers make up 80 percent of revenue.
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
known AS (SELECT revenue FROM revenue WHERE revenue IS NOT NULL),
running AS (SELECT revenue,
                   SUM(revenue) OVER (ORDER BY revenue DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
                   ROW_NUMBER() OVER (ORDER BY revenue DESC) AS k
            FROM known),
totals AS (SELECT COUNT(*) AS customers, SUM(revenue) AS total_revenue FROM known)
SELECT customers, total_revenue,
       CASE WHEN total_revenue > 0 THEN (SELECT MIN(k) FROM running WHERE run >= total_revenue * 0.8) END
         AS top_customers,
       CAST(CASE WHEN total_revenue > 0 THEN (SELECT MIN(k) FROM running WHERE run >= total_revenue * 0.8) END
            AS DOUBLE) / NULLIF(customers, 0) AS customer_share
FROM totals
