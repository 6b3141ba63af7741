-- Support cost as a share of revenue per ordering customer.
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
support AS (SELECT customer_id, SUM(resolution_cost) AS support_cost FROM support_tickets GROUP BY customer_id),
revenue AS (SELECT customer_id, SUM(gross_revenue) AS revenue FROM order_totals
            WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT r.customer_id, r.revenue, COALESCE(s.support_cost, 0) AS support_cost,
       CAST(COALESCE(s.support_cost, 0) AS DOUBLE) / NULLIF(CAST(r.revenue AS DOUBLE), 0) AS support_share
FROM revenue r LEFT JOIN support s ON s.customer_id = r.customer_id
