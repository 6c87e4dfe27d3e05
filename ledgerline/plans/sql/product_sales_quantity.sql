WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
)
SELECT product, CAST(round_even(s, 2) AS DOUBLE) AS sales, CAST(q AS BIGINT) AS quantity FROM (
    SELECT product, COALESCE(SUM(lt), 0) AS s, COALESCE(SUM(quantity), 0) AS q
    FROM lines WHERE product IS NOT NULL GROUP BY product
) ORDER BY s DESC, product
