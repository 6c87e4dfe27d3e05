WITH lines AS (
    SELECT order_id, order_date, customer_id, product, quantity, unit_price,
           CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4)) AS lt
    FROM customer_orders
),
f AS (SELECT o.*, NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = o.customer_id) AS orphan FROM lines o)
SELECT order_date, CAST(COUNT(*) AS BIGINT) AS order_rows, CAST(COUNT(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_rows,
       CAST(round_even(COALESCE(SUM(lt) FILTER (WHERE orphan), 0), 2) AS DOUBLE) AS orphan_sales
FROM f WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date
