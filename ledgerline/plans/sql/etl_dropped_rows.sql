WITH r AS (
    SELECT *, regexp_replace(CASE WHEN order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>') THEN '' ELSE order_date END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dn FROM raw_order_export
)
SELECT order_id, order_date, customer_id, product, quantity, unit_price,
       CASE WHEN dn = '' OR dn IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>') THEN 'missing' ELSE 'invalid' END AS reason
FROM r
WHERE NOT (regexp_matches(dn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_cast(dn AS DATE) IS NOT NULL)
