-- Open balances at the end of 2024 times the share of a year-old balance that stayed unpaid.
WITH totals AS (
    SELECT o.order_id, o.customer_id, o.order_date,
           SUM(i.quantity * p.selling_price) * (100 - o.discount_percent) * 0.01 AS net
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN customer_orders o ON o.order_id = i.order_id
    WHERE o.customer_id IS NOT NULL
    GROUP BY o.order_id, o.customer_id, o.order_date, o.discount_percent),
days AS (SELECT DATE '2024-12-31' AS now, DATE '2024-01-01' AS past),
paid AS (
    SELECT order_id, SUM(amount_paid) AS paid_now,
           SUM(amount_paid) FILTER (payment_date <= past) AS paid_past
    FROM payments, days WHERE payment_date <= now GROUP BY 1),
owed AS (
    SELECT t.customer_id, date_diff('day', t.order_date, now) AS age_now,
           date_diff('day', t.order_date, past) AS age_past,
           round(t.net - COALESCE(p.paid_now, 0), 2) AS open_now,
           round(t.net - COALESCE(p.paid_past, 0), 2) AS open_past
    FROM totals t CROSS JOIN days LEFT JOIN paid p ON p.order_id = t.order_id
    WHERE t.order_date <= now),
rates AS (
    SELECT least((greatest(age_past, 1) - 1) // 30, 3) AS bucket,
           SUM(least(open_past, greatest(open_now, 0)))::DOUBLE / SUM(open_past)::DOUBLE AS rate
    FROM owed WHERE age_past >= 0 AND open_past > 0 GROUP BY 1)
SELECT o.customer_id, SUM(o.open_now) AS open_amount,
       CASE WHEN COUNT(r.rate) = COUNT(*) THEN SUM(o.open_now::DOUBLE * r.rate) END AS expected_loss
FROM owed o LEFT JOIN rates r ON r.bucket = least((greatest(o.age_now, 1) - 1) // 30, 3)
WHERE o.open_now > 0
GROUP BY 1
