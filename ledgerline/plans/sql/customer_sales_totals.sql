WITH lines AS (
    SELECT order_id, order_date, customer_id, product, quantity, unit_price,
           CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4)) AS lt
    FROM customer_orders
)
SELECT o.customer_id, CAST(COUNT(*) AS BIGINT) AS order_lines, CAST(round_even(COALESCE(SUM(o.lt), 0), 2) AS DOUBLE) AS total_sales,
       MIN(o.order_date) AS first_order_date, MAX(o.order_date) AS last_order_date,
       bool_or(EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = o.customer_id)) AS known
FROM lines o WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id ORDER BY o.customer_id
