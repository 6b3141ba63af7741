-- Refunds shared among the products of each refunded order by line value.
WITH op AS (
    SELECT i.order_id, i.product_id, SUM(i.quantity * p.selling_price) AS v
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    GROUP BY 1, 2),
ov AS (SELECT order_id, COALESCE(SUM(v), 0) AS total, COUNT(*) AS products FROM op GROUP BY 1),
rf AS (SELECT order_id, COALESCE(SUM(return_amount), 0) AS r FROM refunds GROUP BY 1),
alloc AS (
    SELECT op.product_id, COUNT(*) AS refunded_orders,
           SUM(CAST(rf.r AS DOUBLE) * CASE WHEN ov.total <> 0
               THEN CAST(COALESCE(op.v, 0) AS DOUBLE) / CAST(ov.total AS DOUBLE)
               ELSE 1.0 / ov.products END) AS allocated_refunds
    FROM op JOIN rf ON rf.order_id = op.order_id JOIN ov ON ov.order_id = op.order_id
    GROUP BY 1),
rev AS (SELECT product_id, SUM(v) AS revenue FROM op GROUP BY 1)
SELECT rev.product_id, p.product_name, rev.revenue,
       COALESCE(a.refunded_orders, 0) AS refunded_orders,
       COALESCE(a.allocated_refunds, 0) AS allocated_refunds,
       COALESCE(a.allocated_refunds, 0) / NULLIF(CAST(rev.revenue AS DOUBLE), 0) AS refund_share
FROM rev
JOIN products p ON p.product_id = rev.product_id
LEFT JOIN alloc a ON a.product_id = rev.product_id
