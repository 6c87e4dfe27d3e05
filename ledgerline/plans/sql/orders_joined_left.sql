WITH lines AS (
    SELECT order_id, order_date, customer_id, product, quantity, unit_price,
           CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4)) AS lt
    FROM customer_orders
)
SELECT o.order_id, o.order_date, o.customer_id, c.customer_name, COALESCE(c.segment, 'Unknown') AS segment,
       o.product, o.quantity, o.unit_price, CAST(round_even(o.lt, 2) AS DOUBLE) AS line_total
FROM lines o LEFT JOIN customer_master c ON o.customer_id = c.customer_id
