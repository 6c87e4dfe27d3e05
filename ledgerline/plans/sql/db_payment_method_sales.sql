SELECT payment_method, CAST(round_even(s, 2) AS DOUBLE) AS total_sales, CAST(n AS BIGINT) AS order_count,
       CASE WHEN n = 0 OR n IS NULL OR s IS NULL THEN NULL ELSE CAST(sign(s) * ((CAST(abs(s) * 100 AS HUGEINT) // (CAST(n AS HUGEINT) * 1)) + CASE WHEN 2 * (CAST(abs(s) * 100 AS HUGEINT) % (CAST(n AS HUGEINT) * 1)) > (CAST(n AS HUGEINT) * 1) OR (2 * (CAST(abs(s) * 100 AS HUGEINT) % (CAST(n AS HUGEINT) * 1)) = (CAST(n AS HUGEINT) * 1) AND (CAST(abs(s) * 100 AS HUGEINT) // (CAST(n AS HUGEINT) * 1)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS DOUBLE) END AS avg_order_amount
FROM (SELECT payment_method AS payment_method, SUM(order_amount) AS s, COUNT(*) AS n FROM sales_orders GROUP BY payment_method)
ORDER BY s DESC, payment_method
