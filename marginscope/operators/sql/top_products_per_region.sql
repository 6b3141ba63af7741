-- The three best-selling products by revenue in each region, ties kept.
WITH per AS (
    SELECT rg.region_id, i.product_id, SUM(i.quantity * p.selling_price) AS revenue
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN regions rg ON rg.region_id = c.region_id
    GROUP BY 1, 2),
ranked AS (SELECT region_id, product_id, revenue,
                  CAST(RANK() OVER (PARTITION BY region_id ORDER BY revenue DESC) AS INTEGER) AS product_rank
           FROM per WHERE revenue IS NOT NULL)
SELECT * FROM ranked WHERE product_rank <= 3
