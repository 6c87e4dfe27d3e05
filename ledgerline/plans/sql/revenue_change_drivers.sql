WITH sold AS (
    SELECT product AS p, date_trunc('month', CAST(date AS DATE)) AS m, SUM(quantity) AS u,
           SUM(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4))) AS s
    FROM retail_sales WHERE date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
),
months AS (SELECT CAST(unnest(generate_series(min(m) + INTERVAL 1 MONTH, max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM sold),
pairs AS (
    SELECT months.m, k.p, COALESCE(a.u, 0) AS u0, COALESCE(a.s, 0) AS s0, COALESCE(b.u, 0) AS u1, COALESCE(b.s, 0) AS s1
    FROM months CROSS JOIN (SELECT DISTINCT p FROM sold) k
    LEFT JOIN sold a ON a.p IS NOT DISTINCT FROM k.p AND a.m = months.m - INTERVAL 1 MONTH
    LEFT JOIN sold b ON b.p IS NOT DISTINCT FROM k.p AND b.m = months.m
),
effects AS (
    SELECT m, CAST(s0 AS DOUBLE) AS s0, CAST(s1 AS DOUBLE) AS s1, u0 > 0 AND u1 > 0 AS stayed,
           CASE WHEN u0 > 0 THEN CAST(u1 AS DOUBLE) * CAST(s0 AS DOUBLE) / CAST(u0 AS DOUBLE) END AS old_price
    FROM pairs
)
SELECT strftime(m, '%Y-%m') AS month, CAST(round_even(CAST(SUM(s0) AS DECIMAL(30,8)), 2) AS DOUBLE) AS previous_sales, CAST(round_even(CAST(SUM(s1) AS DECIMAL(30,8)), 2) AS DOUBLE) AS sales,
       CAST(round_even(CAST(SUM(CASE WHEN stayed THEN old_price - s0 ELSE 0 END) AS DECIMAL(30,8)), 2) AS DOUBLE) AS volume_effect,
       CAST(round_even(CAST(SUM(CASE WHEN stayed THEN s1 - old_price ELSE 0 END) AS DECIMAL(30,8)), 2) AS DOUBLE) AS price_effect,
       CAST(round_even(CAST(SUM(CASE WHEN stayed THEN 0 ELSE s1 - s0 END) AS DECIMAL(30,8)), 2) AS DOUBLE) AS assortment_effect
FROM effects GROUP BY m ORDER BY month
