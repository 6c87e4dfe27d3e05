WITH src AS (SELECT customer_segment AS segment, order_amount FROM sales_orders),
r AS (
    SELECT segment, order_amount AS v, row_number() OVER (PARTITION BY segment ORDER BY order_amount) - 1 AS rk, COUNT(*) OVER (PARTITION BY segment) AS n
    FROM src WHERE order_amount IS NOT NULL
),
q AS (SELECT segment, max(n) AS n, CAST(max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) + (max(CASE WHEN rk = CAST(ceil((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) - max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10)))) AS BIGINT) THEN v END)) * max((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10))) - floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10))))) AS DOUBLE) AS q1, CAST(max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) + (max(CASE WHEN rk = CAST(ceil((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) - max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10)))) AS BIGINT) THEN v END)) * max((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10))) - floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10))))) AS DOUBLE) AS median, CAST(max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) + (max(CASE WHEN rk = CAST(ceil((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) - max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10)))) AS BIGINT) THEN v END)) * max((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10))) - floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10))))) AS DOUBLE) AS q3 FROM r GROUP BY ALL)
SELECT segment, CAST(n AS BIGINT) AS orders, q1, median, q3 FROM q ORDER BY segment
