WITH lines AS (
    SELECT date, product, category, quantity,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS lt
    FROM retail_sales
),
r AS (
    SELECT lt AS v, row_number() OVER ( ORDER BY lt) - 1 AS rk, COUNT(*) OVER () AS n
    FROM lines WHERE lt IS NOT NULL
),
q AS (SELECT max(n) AS n, CAST(max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) + (max(CASE WHEN rk = CAST(ceil((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) - max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10)))) AS BIGINT) THEN v END)) * max((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10))) - floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.25 AS DECIMAL(12,10))))) AS DOUBLE) AS q1, CAST(max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) + (max(CASE WHEN rk = CAST(ceil((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) - max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10)))) AS BIGINT) THEN v END)) * max((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10))) - floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.5 AS DECIMAL(12,10))))) AS DOUBLE) AS median, CAST(max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) + (max(CASE WHEN rk = CAST(ceil((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10)))) AS BIGINT) THEN v END) - max(CASE WHEN rk = CAST(floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10)))) AS BIGINT) THEN v END)) * max((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10))) - floor((CAST(n - 1 AS DECIMAL(38,0)) * CAST(0.75 AS DECIMAL(12,10))))) AS DOUBLE) AS q3 FROM r GROUP BY ALL)
SELECT CAST((SELECT COUNT(lt) FROM lines) AS BIGINT) AS lines, q1, median, q3
FROM (SELECT 1) AS one LEFT JOIN q ON TRUE
