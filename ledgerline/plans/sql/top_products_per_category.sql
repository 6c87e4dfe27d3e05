WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
),
g AS (
    SELECT category, product, COALESCE(SUM(lt), 0) AS s, COALESCE(SUM(quantity), 0) AS q
    FROM lines WHERE category IS NOT NULL AND product IS NOT NULL GROUP BY category, product
),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY s DESC, product) AS rk FROM g)
SELECT category, CAST(rk AS BIGINT) AS rank, product, CAST(round_even(s, 2) AS DOUBLE) AS sales, CAST(q AS BIGINT) AS quantity
FROM r WHERE rk <= 3 ORDER BY category, rank
