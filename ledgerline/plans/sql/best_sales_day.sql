WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
),
d AS (SELECT date, round_even(COALESCE(SUM(lt), 0), 2) AS r FROM lines WHERE date IS NOT NULL GROUP BY date)
SELECT date, CAST(r AS DOUBLE) AS sales FROM d ORDER BY r DESC, date LIMIT 1
