SELECT month, payment_method, CAST(n AS BIGINT) AS orders, CAST(round_even(s, 2) AS DOUBLE) AS total_sales,
       CAST(s AS DOUBLE) / CAST(SUM(s) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM (SELECT strftime(order_date, '%Y-%m') AS month, payment_method, COUNT(*) AS n, SUM(order_amount) AS s
      FROM sales_orders GROUP BY 1, 2)
ORDER BY month, s DESC, payment_method
