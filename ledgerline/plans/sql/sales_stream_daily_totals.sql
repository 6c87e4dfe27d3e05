WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
)
SELECT date, CAST(round_even(COALESCE(SUM(lt), 0), 2) AS DOUBLE) AS sales
FROM lines WHERE date IS NOT NULL GROUP BY date ORDER BY date
