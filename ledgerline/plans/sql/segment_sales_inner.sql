WITH lines AS (
    SELECT order_id, order_date, customer_id, product, quantity, unit_price,
           CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4)) AS lt
    FROM customer_orders
)
SELECT segment, CAST(round_even(s, 2) AS DOUBLE) AS total_sales, CAST(oc AS BIGINT) AS order_count,
       CASE WHEN n_lt = 0 OR n_lt IS NULL OR s_nn IS NULL THEN NULL ELSE CAST(sign(s_nn) * ((CAST(abs(s_nn) * 10000 AS HUGEINT) // (CAST(n_lt AS HUGEINT) * 100)) + CASE WHEN 2 * (CAST(abs(s_nn) * 10000 AS HUGEINT) % (CAST(n_lt AS HUGEINT) * 100)) > (CAST(n_lt AS HUGEINT) * 100) OR (2 * (CAST(abs(s_nn) * 10000 AS HUGEINT) % (CAST(n_lt AS HUGEINT) * 100)) = (CAST(n_lt AS HUGEINT) * 100) AND (CAST(abs(s_nn) * 10000 AS HUGEINT) // (CAST(n_lt AS HUGEINT) * 100)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS DOUBLE) END AS avg_order_amount, CAST(uc AS BIGINT) AS unique_customers
FROM (
    SELECT c.segment AS segment, COALESCE(SUM(o.lt), 0) AS s, SUM(o.lt) AS s_nn, COUNT(o.lt) AS n_lt,
           COUNT(o.order_id) AS oc, COUNT(DISTINCT o.customer_id) AS uc
    FROM lines o JOIN customer_master c ON o.customer_id = c.customer_id
    WHERE c.segment IS NOT NULL
    GROUP BY 1
) ORDER BY s DESC, segment
