WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
),
d AS (SELECT date, round_even(COALESCE(SUM(lt), 0), 2) AS r FROM lines WHERE date IS NOT NULL GROUP BY date),
c AS (SELECT category, round_even(COALESCE(SUM(lt), 0), 2) AS r, COALESCE(SUM(lt), 0) AS s
      FROM lines WHERE category IS NOT NULL GROUP BY category ORDER BY s DESC, category LIMIT 1),
p AS (SELECT product, round_even(COALESCE(SUM(lt), 0), 2) AS r, COALESCE(SUM(lt), 0) AS s
      FROM lines WHERE product IS NOT NULL GROUP BY product ORDER BY s DESC, product LIMIT 1),
b AS (SELECT date, r FROM d ORDER BY r DESC, date LIMIT 1),
u AS (
    SELECT 1 AS position, 'day' AS kind, date AS subject, r FROM b
    UNION ALL SELECT 2, 'category', category, r FROM c
    UNION ALL SELECT 3, 'product', product, r FROM p
)
SELECT CAST(position AS BIGINT) AS position, kind, subject, CAST(r AS DOUBLE) AS amount,
       CASE kind WHEN 'day' THEN 'The best sales day was ' WHEN 'category' THEN 'The top category was '
                 ELSE 'The top product was ' END || subject || ' with sales of ' || regexp_replace(regexp_replace(CAST(CAST(r AS DECIMAL(38,2)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') || '.' AS text
FROM u ORDER BY position
