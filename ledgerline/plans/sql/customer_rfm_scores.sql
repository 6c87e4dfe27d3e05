WITH orders AS (
    SELECT DISTINCT order_id, order_date, customer_id, CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4)) AS lt
    FROM customer_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
per AS (
    SELECT customer_id, max(order_date) AS last_order_date, COUNT(*) AS order_count, COALESCE(SUM(lt), 0) AS s,
           date_diff('day', CAST(max(order_date) AS DATE), (SELECT CAST(max(order_date) AS DATE) FROM orders)) AS recency_days
    FROM orders GROUP BY customer_id
)
SELECT customer_id, last_order_date, recency_days, order_count, CAST(round_even(s, 2) AS DOUBLE) AS total_sales,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY s) - 1) // COUNT(*) OVER () AS m_score
FROM per
