-- Accounts whose names match once case and spacing are ignored.
WITH named AS (
    SELECT customer_id, customer_name,
           lower(regexp_replace(trim(regexp_replace(customer_name, '\s+', ' ', 'g')), '^ | $', '', 'g')) AS normalized_name
    FROM customers WHERE customer_name IS NOT NULL)
SELECT normalized_name, COUNT(DISTINCT customer_id) AS customer_count,
       COUNT(DISTINCT customer_name) AS spelling_count
FROM named WHERE normalized_name <> ''
GROUP BY normalized_name HAVING COUNT(DISTINCT customer_id) >= 2
