SELECT CAST(order_date AS VARCHAR) AS date, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE order_amount >= 500) AS BIGINT) AS high_value_orders,
       CAST(round_even(COALESCE(SUM(order_amount) FILTER (WHERE order_amount >= 500), 0), 2) AS DOUBLE) AS high_value_sales,
       CAST(round_even(SUM(order_amount), 2) AS DOUBLE) AS sales
FROM sales_orders GROUP BY order_date ORDER BY date
