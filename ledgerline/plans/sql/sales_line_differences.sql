WITH a AS (SELECT date, product, category, quantity, price, COUNT(*) AS n FROM retail_sales GROUP BY ALL),
b AS (SELECT date, product, category, quantity, price, COUNT(*) AS n FROM retail_sales_mirror GROUP BY ALL),
lines AS (
    SELECT date, product, category, quantity, price, n AS j, 0 AS p FROM a
    UNION ALL SELECT date, product, category, quantity, price, 0, n FROM b
),
both_sides AS (SELECT date, product, category, quantity, price, SUM(j) AS j, SUM(p) AS p FROM lines GROUP BY ALL)
SELECT date, product, category, quantity, price, CAST(j AS BIGINT) AS json_copies, CAST(p AS BIGINT) AS parquet_copies,
       CAST(round_even(CAST(p - j AS DECIMAL(9,0)) * CAST(quantity AS DECIMAL(9,0)) * CAST(price AS DECIMAL(18,4)), 2) AS DOUBLE) AS sales_difference
FROM both_sides WHERE j <> p
