SELECT CAST(order_date AS VARCHAR) AS date, CAST(round_even(SUM(order_amount), 2) AS DOUBLE) AS sales
FROM sales_orders GROUP BY order_date ORDER BY date
