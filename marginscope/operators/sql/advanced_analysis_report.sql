-- Analysis report: the twenty best customers by net profit rank.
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
returns AS (SELECT order_id, COALESCE(SUM(return_amount), 0) AS total_returns FROM refunds GROUP BY order_id),
per_customer AS (
    SELECT t.customer_id,
           SUM(CAST(t.gross_revenue AS DECIMAL(18,2)) * (100 - t.discount_percent) * 0.01) AS net_dec,
           SUM(t.total_cost) AS total_cost,
           SUM(COALESCE(r.total_returns, 0)) AS total_returns
    FROM order_totals t LEFT JOIN returns r ON r.order_id = t.order_id
    GROUP BY t.customer_id
),
ranked AS (
    SELECT customer_id, CAST(net_dec AS DOUBLE) AS total_revenue, total_cost, total_returns,
           CAST(net_dec - total_cost - total_returns AS DOUBLE) AS total_profit,
           RANK() OVER (ORDER BY net_dec - total_cost - total_returns DESC NULLS LAST) AS profit_rank
    FROM per_customer
)
SELECT * FROM ranked ORDER BY profit_rank, customer_id NULLS LAST LIMIT 20
