WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
),
dd AS (SELECT date AS label, COALESCE(SUM(lt), 0) AS s FROM lines WHERE date IS NOT NULL GROUP BY date),
cc AS (SELECT category AS label, COALESCE(SUM(lt), 0) AS s FROM lines WHERE category IS NOT NULL GROUP BY category),
pp AS (SELECT product AS label, COALESCE(SUM(lt), 0) AS s, COALESCE(SUM(quantity), 0) AS q
       FROM lines WHERE product IS NOT NULL GROUP BY product ORDER BY s DESC, product LIMIT 3),
sec AS (
    SELECT 'daily_sales' AS section, row_number() OVER (ORDER BY label) AS position, label, s, CAST(NULL AS BIGINT) AS q FROM dd
    UNION ALL SELECT 'category_sales', row_number() OVER (ORDER BY s DESC, label), label, s, NULL FROM cc
    UNION ALL SELECT 'top_products', row_number() OVER (ORDER BY s DESC, label), label, s, q FROM pp
),
v AS (SELECT section AS chart, position, label, CAST(round_even(s, 2) AS DOUBLE) AS value FROM sec)
SELECT chart, CAST(position AS BIGINT) AS position, label, value,
       value / greatest(max(value) OVER (PARTITION BY chart), 1.0) AS scaled
FROM v ORDER BY chart, position
