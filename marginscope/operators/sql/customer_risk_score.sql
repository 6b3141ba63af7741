-- Risk score per ordering customer.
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
base AS (SELECT customer_id, SUM(gross_revenue) AS revenue, SUM(total_cost) AS cost
         FROM order_totals GROUP BY customer_id),
delay AS (SELECT o.customer_id, AVG(date_diff('day', o.order_date, p.payment_date)) AS d
          FROM payments p JOIN customer_orders o ON o.order_id = p.order_id GROUP BY o.customer_id),
refund_rows AS (SELECT order_id, COUNT(*) AS n FROM refunds GROUP BY order_id),
ratio AS (SELECT o.customer_id, CAST(COALESCE(SUM(rr.n), 0) AS DOUBLE) / COUNT(DISTINCT o.order_id) AS r
          FROM customer_orders o LEFT JOIN refund_rows rr ON rr.order_id = o.order_id
          GROUP BY o.customer_id),
tickets AS (SELECT customer_id, COUNT(*) AS n FROM support_tickets GROUP BY customer_id),
scored AS (
    SELECT b.customer_id, b.revenue, b.revenue - b.cost AS gross_profit,
           COALESCE(d.d, 0) AS avg_delay_days, COALESCE(r.r, 0) AS return_ratio,
           COALESCE(t.n, 0) AS ticket_count,
           CAST(COALESCE(d.d, 0) AS DOUBLE) * CAST(0.3 AS DOUBLE)
             + CAST(COALESCE(r.r, 0) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(0.3 AS DOUBLE)
             + CAST(COALESCE(t.n, 0) AS DOUBLE) * CAST(0.2 AS DOUBLE)
             + CASE WHEN b.revenue - b.cost < 0 THEN CAST(20 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS risk_score
    FROM base b
    LEFT JOIN delay d ON d.customer_id = b.customer_id
    LEFT JOIN ratio r ON r.customer_id = b.customer_id
    LEFT JOIN tickets t ON t.customer_id = b.customer_id
)
SELECT * FROM scored
