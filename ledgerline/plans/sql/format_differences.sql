WITH s AS (
    SELECT 'json' AS side, * FROM retail_sales UNION ALL SELECT 'parquet', * FROM retail_sales_mirror
),
l AS (SELECT side, date, product, category, quantity,
             CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt FROM s),
dd AS (SELECT side, date AS label, COALESCE(SUM(lt), 0) AS v FROM l WHERE date IS NOT NULL GROUP BY 1, 2),
cc AS (SELECT side, category AS label, COALESCE(SUM(lt), 0) AS v FROM l WHERE category IS NOT NULL GROUP BY 1, 2),
pp0 AS (SELECT side, product AS label, COALESCE(SUM(lt), 0) AS v, COALESCE(SUM(quantity), 0) AS q
        FROM l WHERE product IS NOT NULL GROUP BY 1, 2),
pp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY side ORDER BY v DESC, label) AS rk FROM pp0) WHERE rk <= 3),
sec AS (
    SELECT side, 'daily_sales' AS section, row_number() OVER (PARTITION BY side ORDER BY label) AS position,
           label, CAST(round_even(v, 2) AS DOUBLE) AS sales, CAST(NULL AS BIGINT) AS quantity FROM dd
    UNION ALL SELECT side, 'category_sales', row_number() OVER (PARTITION BY side ORDER BY v DESC, label),
           label, CAST(round_even(v, 2) AS DOUBLE), NULL FROM cc
    UNION ALL SELECT side, 'top_products', rk, label, CAST(round_even(v, 2) AS DOUBLE), CAST(q AS BIGINT) FROM pp
),
a AS (SELECT section, position - 1 AS idx, label, sales, quantity FROM sec WHERE side = 'json'),
b AS (SELECT section, position - 1 AS idx, label, sales, quantity FROM sec WHERE side = 'parquet'),
d AS (
    SELECT COALESCE(a.section, b.section) AS section, CAST(COALESCE(a.idx, b.idx) AS BIGINT) AS "index",
           a.label AS json_label, a.sales AS json_sales, a.quantity AS json_quantity,
           b.label AS parquet_label, b.sales AS parquet_sales, b.quantity AS parquet_quantity
    FROM a FULL OUTER JOIN b ON a.section = b.section AND a.idx = b.idx
    WHERE a.section IS NULL OR b.section IS NULL
       OR a.label IS DISTINCT FROM b.label OR a.sales IS DISTINCT FROM b.sales OR a.quantity IS DISTINCT FROM b.quantity
)
SELECT * FROM d ORDER BY section, "index"
