SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(MIN(order_date) AS VARCHAR) AS date_range_start, CAST(MAX(order_date) AS VARCHAR) AS date_range_end,
       CAST(round_even(COALESCE(SUM(order_amount), 0), 2) AS DOUBLE) AS total_revenue,
       CAST(COUNT(*) FILTER (WHERE order_amount >= 500) AS BIGINT) AS high_value_order_count
FROM sales_orders
