WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
)
SELECT category, CAST(round_even(s, 2) AS DOUBLE) AS sales FROM (
    SELECT category, COALESCE(SUM(lt), 0) AS s FROM lines WHERE category IS NOT NULL GROUP BY category
) ORDER BY s DESC, category
