WITH sums AS (
    SELECT date_trunc('month', CAST(date AS DATE)) AS m,
           COALESCE(SUM(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4))), 0) AS s
    FROM retail_sales WHERE date IS NOT NULL GROUP BY 1
),
months AS (
    SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM sums
),
sales AS (SELECT months.m, round_even(COALESCE(s, 0), 2) AS v FROM months LEFT JOIN sums ON months.m = sums.m)
SELECT strftime(a.m, '%Y-%m') AS month, CAST(a.v AS DOUBLE) AS sales,
       CASE WHEN b.v <> 0 THEN CAST(a.v - b.v AS DOUBLE) / CAST(b.v AS DOUBLE) END AS month_growth,
       CASE WHEN c.v <> 0 THEN CAST(a.v - c.v AS DOUBLE) / CAST(c.v AS DOUBLE) END AS year_growth,
       CAST((SELECT SUM(d.v) FROM sales d WHERE year(d.m) = year(a.m) AND d.m <= a.m) AS DOUBLE) AS year_to_date
FROM sales a
LEFT JOIN sales b ON b.m = a.m - INTERVAL 1 MONTH
LEFT JOIN sales c ON c.m = a.m - INTERVAL 1 YEAR
ORDER BY month
