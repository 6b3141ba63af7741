-- Revenue, discount, cost and gross profit per region.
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
regioned AS (
    SELECT t.*, rg.region_id
    FROM order_totals t
    LEFT JOIN customers c ON c.customer_id = t.customer_id
    LEFT JOIN regions rg ON rg.region_id = c.region_id)
SELECT r.region_id, rg.region_name, COUNT(*) AS order_count, SUM(gross_revenue) AS gross_revenue,
       SUM(total_cost) AS total_cost,
       CAST(SUM(CAST(gross_revenue AS DECIMAL(18,2)) * (100 - discount_percent) * 0.01) AS DOUBLE) AS net_revenue,
       SUM(gross_revenue) - SUM(total_cost) AS gross_profit
FROM regioned r LEFT JOIN regions rg ON rg.region_id = r.region_id
GROUP BY r.region_id, rg.region_name
