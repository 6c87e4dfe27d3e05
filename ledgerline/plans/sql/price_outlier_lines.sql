-- Quartiles times 4 and bounds times 8, so that all comparisons are exact.
WITH lines AS (
    SELECT *, CAST(price AS DECIMAL(18,4)) AS v FROM retail_sales WHERE product IS NOT NULL AND price IS NOT NULL
),
r AS (
    SELECT product, v, row_number() OVER (PARTITION BY product ORDER BY v) - 1 AS k, COUNT(*) OVER (PARTITION BY product) - 1 AS m
    FROM lines
),
q AS (
    SELECT product,
           max(CASE WHEN k = m // 4 THEN v END) * (4 - max(m) % 4) + max(CASE WHEN k = (m + 3) // 4 THEN v END) * (max(m) % 4) AS q1,
           max(CASE WHEN k = 3 * m // 4 THEN v END) * (4 - 3 * max(m) % 4) + max(CASE WHEN k = (3 * m + 3) // 4 THEN v END) * (3 * max(m) % 4) AS q3
    FROM r GROUP BY product
),
b AS (SELECT product, 2 * q1 - 3 * (q3 - q1) AS low, 2 * q3 + 3 * (q3 - q1) AS high FROM q)
SELECT date, lines.product AS product, category, quantity, price,
       CAST(low AS DOUBLE) / 8 AS lower_bound, CAST(high AS DOUBLE) / 8 AS upper_bound
FROM lines JOIN b ON b.product = lines.product WHERE 8 * v < low OR 8 * v > high
