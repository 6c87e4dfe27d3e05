WITH s AS (
    SELECT 'json' AS side, * FROM retail_sales UNION ALL SELECT 'parquet', * FROM retail_sales_mirror
),
d AS (SELECT side, date, round_even(COALESCE(SUM(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4))), 0), 2) AS v
      FROM s WHERE date IS NOT NULL GROUP BY 1, 2),
a AS (SELECT date, v FROM d WHERE side = 'json'),
b AS (SELECT date, v FROM d WHERE side = 'parquet')
SELECT COALESCE(a.date, b.date) AS date, CAST(a.v AS DOUBLE) AS json_sales, CAST(b.v AS DOUBLE) AS parquet_sales,
       CAST(round_even(b.v - a.v, 2) AS DOUBLE) AS difference
FROM a FULL OUTER JOIN b ON a.date = b.date
WHERE a.date IS NULL OR b.date IS NULL OR a.v <> b.v
ORDER BY date
