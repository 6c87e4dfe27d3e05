WITH p AS (
    SELECT product, COALESCE(SUM(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4))), 0) AS s
    FROM retail_sales WHERE product IS NOT NULL GROUP BY product
),
r AS (
    SELECT *, row_number() OVER w AS rank, SUM(greatest(s, 0)) OVER w AS upto, SUM(greatest(s, 0)) OVER () AS total
    FROM p WINDOW w AS (ORDER BY s DESC, product ROWS UNBOUNDED PRECEDING)
)
SELECT rank, product, CAST(round_even(s, 2) AS DOUBLE) AS sales,
       CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN s <= 0 THEN 'C' WHEN (upto - s) * 100 < total * 80 THEN 'A'
            WHEN (upto - s) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r ORDER BY rank
