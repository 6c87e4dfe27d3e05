WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
),
d AS (SELECT date, round_even(COALESCE(SUM(lt), 0), 2) AS r FROM lines WHERE date IS NOT NULL GROUP BY date),
t AS (SELECT COUNT(*) AS n FROM retail_sales),
a AS (SELECT COALESCE(SUM(r), 0) AS rev FROM d),
b AS (SELECT date, r FROM d ORDER BY r DESC, date LIMIT 1)
SELECT CAST(t.n AS BIGINT) AS total_orders, CAST(a.rev AS DOUBLE) AS total_revenue,
       CASE WHEN t.n = 0 OR t.n IS NULL OR a.rev IS NULL THEN NULL ELSE CAST(sign(a.rev) * ((CAST(abs(a.rev) * 100 AS HUGEINT) // (CAST(t.n AS HUGEINT) * 1)) + CASE WHEN 2 * (CAST(abs(a.rev) * 100 AS HUGEINT) % (CAST(t.n AS HUGEINT) * 1)) > (CAST(t.n AS HUGEINT) * 1) OR (2 * (CAST(abs(a.rev) * 100 AS HUGEINT) % (CAST(t.n AS HUGEINT) * 1)) = (CAST(t.n AS HUGEINT) * 1) AND (CAST(abs(a.rev) * 100 AS HUGEINT) // (CAST(t.n AS HUGEINT) * 1)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS DOUBLE) END AS average_order_value,
       b.date AS best_sales_day, CAST(b.r AS DOUBLE) AS best_sales_amount
FROM t CROSS JOIN a LEFT JOIN b ON TRUE
