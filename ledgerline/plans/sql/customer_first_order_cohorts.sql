WITH l AS (
    SELECT customer_id, substr(order_date, 1, 7) AS order_month,
           CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4)) AS lt
    FROM customer_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, MIN(order_month) AS cohort_month FROM l GROUP BY customer_id)
SELECT f.cohort_month, l.order_month, CAST(COUNT(DISTINCT l.customer_id) AS BIGINT) AS customers,
       CAST(COUNT(*) AS BIGINT) AS order_lines, CAST(round_even(COALESCE(SUM(l.lt), 0), 2) AS DOUBLE) AS sales
FROM l JOIN f ON l.customer_id = f.customer_id
GROUP BY 1, 2 ORDER BY 1, 2
