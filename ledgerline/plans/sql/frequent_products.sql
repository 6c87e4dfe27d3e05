SELECT product, CAST(COUNT(*) AS BIGINT) AS approx_lines
FROM retail_sales WHERE product IS NOT NULL GROUP BY product
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM retail_sales)
ORDER BY approx_lines DESC, product
