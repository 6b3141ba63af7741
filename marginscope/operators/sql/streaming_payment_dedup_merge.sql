-- One row per payment id.
SELECT DISTINCT payment_id, order_id, payment_date, amount_paid FROM payments
