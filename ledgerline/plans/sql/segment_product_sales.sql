WITH lines AS (
    SELECT order_id, order_date, customer_id, product, quantity, unit_price,
           CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4)) AS lt
    FROM customer_orders
),
sp AS (
    SELECT c.segment, o.product, COALESCE(SUM(o.lt), 0) AS s, COALESCE(SUM(o.quantity), 0) AS q
    FROM lines o JOIN customer_master c ON o.customer_id = c.customer_id
    WHERE c.segment IS NOT NULL AND o.product IS NOT NULL GROUP BY 1, 2
)
SELECT segment, product, CAST(round_even(s, 2) AS DOUBLE) AS total_sales, CAST(q AS BIGINT) AS total_quantity
FROM sp ORDER BY s DESC, segment, product
