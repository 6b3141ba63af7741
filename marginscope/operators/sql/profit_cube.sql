-- Net profit by region, product and month with every subtotal.
WITH lines AS (
    SELECT i.order_id, i.product_id, o.customer_id, date_trunc('month', o.order_date)::DATE AS order_month,
           i.quantity * p.selling_price AS value, i.quantity * p.cost_price AS cost, o.discount_percent
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id),
sizes AS (
    SELECT order_id, SUM(abs(COALESCE(value, 0))) AS worth, COUNT(*) AS n FROM lines GROUP BY order_id),
returned AS (
    SELECT order_id, SUM(return_amount) AS amount FROM refunds GROUP BY order_id),
spread AS (
    SELECT rg.region_id, l.product_id, l.order_month, l.cost,
           CAST(l.value AS DECIMAL(18,2)) * (100 - l.discount_percent) * 0.01 AS net,
           COALESCE(r.amount, 0)::DOUBLE
             * CASE WHEN s.worth > 0 THEN abs(COALESCE(l.value, 0))::DOUBLE / s.worth::DOUBLE ELSE 1.0 / s.n END AS refund
    FROM lines l
    JOIN sizes s ON s.order_id = l.order_id
    LEFT JOIN returned r ON r.order_id = l.order_id
    LEFT JOIN customers c ON c.customer_id = l.customer_id
    LEFT JOIN regions rg ON rg.region_id = c.region_id),
cubed AS (
    SELECT region_id, product_id, order_month,
           GROUPING(region_id) = 1 AS all_regions, GROUPING(product_id) = 1 AS all_products,
           GROUPING(order_month) = 1 AS all_months,
           SUM(net)::DOUBLE AS net_revenue, SUM(cost) AS total_cost, SUM(refund) AS refunds
    FROM spread GROUP BY CUBE (region_id, product_id, order_month))
SELECT *, net_revenue - total_cost::DOUBLE - refunds AS net_profit FROM cubed
