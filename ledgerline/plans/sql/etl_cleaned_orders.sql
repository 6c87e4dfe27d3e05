WITH n AS (
    SELECT regexp_replace(CASE WHEN order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>') THEN '' ELSE order_id END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS order_id,
           regexp_replace(CASE WHEN order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>') THEN '' ELSE order_date END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS order_date,
           regexp_replace(CASE WHEN customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>') THEN '' ELSE customer_id END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS customer_id,
           regexp_replace(CASE WHEN product IS NULL OR product IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>') THEN '' ELSE product END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS product,
           regexp_replace(CASE WHEN quantity IS NULL OR quantity IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>') THEN '' ELSE quantity END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS quantity,
           regexp_replace(CASE WHEN unit_price IS NULL OR unit_price IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>') THEN '' ELSE unit_price END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS unit_price
    FROM raw_order_export
),
k AS (
    SELECT *,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(order_date AS DATE) END AS d,
           CASE WHEN regexp_matches(quantity, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(quantity AS DECIMAL(28,10)) END AS q0,
           CASE WHEN regexp_matches(unit_price, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(unit_price AS DECIMAL(28,10)) END AS p0
    FROM n
),
kept AS (SELECT *, CASE WHEN q0 > 0 THEN q0 END AS q, CASE WHEN p0 >= 0 THEN p0 END AS p FROM k WHERE d IS NOT NULL),
qr AS (SELECT q AS v, row_number() OVER (ORDER BY q) - 1 AS rk, COUNT(*) OVER () AS n FROM kept WHERE q IS NOT NULL),
qm AS (SELECT max(n) AS n, (max(CASE WHEN rk = (n - 1) // 2 THEN v END) + max(CASE WHEN rk = n // 2 THEN v END)) * 0.5 AS med FROM qr),
pr AS (SELECT p AS v, row_number() OVER (ORDER BY p) - 1 AS rk, COUNT(*) OVER () AS n FROM kept WHERE p IS NOT NULL),
pm AS (SELECT max(n) AS n, (max(CASE WHEN rk = (n - 1) // 2 THEN v END) + max(CASE WHEN rk = n // 2 THEN v END)) * 0.5 AS med FROM pr),
fills AS (SELECT COALESCE(qm.n, 0) AS qn, COALESCE(qm.med, 1) AS qf, COALESCE(pm.n, 0) AS pn, COALESCE(pm.med, 0) AS pf
          FROM qm CROSS JOIN pm),
clean AS (
    SELECT order_id, strftime(d, '%Y-%m-%d') AS order_date,
           CASE WHEN customer_id = '' THEN 'UNKNOWN_CUSTOMER' ELSE customer_id END AS customer_id,
           product,
           CAST(round_even(COALESCE(q, qf), 0) AS BIGINT) AS quantity,
           CAST(COALESCE(p, pf) AS DOUBLE) AS unit_price,
           strftime(d, '%Y-%m') AS order_month,
           CAST(round_even(CAST(round_even(COALESCE(q, qf), 0) AS DECIMAL(20,0)) * COALESCE(p, pf), 2) AS DOUBLE) AS line_total,
           round_even(CAST(round_even(COALESCE(q, qf), 0) AS DECIMAL(20,0)) * COALESCE(p, pf), 2) AS line_total_d,
           customer_id = '' AS f_c, q IS NULL AS f_q, p IS NULL AS f_p
    FROM kept CROSS JOIN fills
)
SELECT order_id, order_date, customer_id, product, quantity, unit_price, order_month, line_total FROM clean ORDER BY order_date, order_id
