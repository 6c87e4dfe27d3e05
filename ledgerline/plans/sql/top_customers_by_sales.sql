WITH lines AS (
    SELECT order_id, order_date, customer_id, product, quantity, unit_price,
           CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4)) AS lt
    FROM customer_orders
),
g AS (SELECT customer_id, COALESCE(SUM(lt), 0) AS s, COUNT(*) AS n FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY s DESC, customer_id) AS rk FROM g)
SELECT CAST(rk AS BIGINT) AS rank, customer_id, CAST(round_even(s, 2) AS DOUBLE) AS total_sales, CAST(n AS BIGINT) AS order_lines
FROM r WHERE rk <= 10 ORDER BY rank
