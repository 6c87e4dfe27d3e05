WITH known AS (SELECT DISTINCT customer_id AS id, lower(regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k FROM customer_master),
orphan AS (
    SELECT customer_id, lower(regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k, COUNT(*) AS order_rows,
           COALESCE(SUM(CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4))), 0) AS s
    FROM customer_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM known WHERE id IS NOT NULL)
    GROUP BY customer_id
)
SELECT customer_id, COUNT(*) AS candidates, CASE WHEN COUNT(*) = 1 THEN min(id) END AS suggested_customer_id,
       max(order_rows) AS order_rows, CAST(round_even(max(s), 2) AS DOUBLE) AS recoverable_sales
FROM orphan JOIN known USING (k) GROUP BY customer_id
