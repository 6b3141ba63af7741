WITH tickets AS (
    SELECT *, ticket_date - lag(ticket_date) OVER (PARTITION BY customer_id ORDER BY ticket_date) AS gap
    FROM support_tickets
    WHERE customer_id IS NOT NULL AND ticket_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 7)
        OVER (PARTITION BY customer_id ORDER BY ticket_date) AS episode
    FROM tickets
), episodes AS (
    SELECT customer_id, min(ticket_date) AS first_date, max(ticket_date) AS last_date,
        count(*) AS ticket_count, coalesce(sum(resolution_cost), 0) AS support_cost
    FROM numbered
    GROUP BY customer_id, episode
)
SELECT e.*, (
    SELECT max_by(o.order_id, (o.order_date, o.order_id)) FROM customer_orders o
    WHERE o.customer_id = e.customer_id AND o.order_date <= e.first_date
) AS order_id
FROM episodes e
