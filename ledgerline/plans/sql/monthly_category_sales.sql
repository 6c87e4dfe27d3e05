WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
)
SELECT month, category, CAST(round_even(s, 2) AS DOUBLE) AS sales, CAST(q AS BIGINT) AS quantity, CAST(n AS BIGINT) AS lines FROM (
    SELECT substr(date, 1, 7) AS month, category, COALESCE(SUM(lt), 0) AS s,
           COALESCE(SUM(quantity), 0) AS q, COUNT(*) AS n
    FROM lines WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
) ORDER BY month, s DESC, category
