WITH lines AS (
    SELECT order_id, order_date, customer_id, product, quantity, unit_price,
           CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4)) AS lt
    FROM customer_orders
)
SELECT order_id, order_date, customer_id, product, CAST(round_even(lt, 2) AS DOUBLE) AS line_total
FROM lines o WHERE NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = o.customer_id)
ORDER BY order_date NULLS LAST, order_id NULLS LAST
