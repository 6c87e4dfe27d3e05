SELECT 'order_id' AS field, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE order_id IS NOT NULL AND regexp_replace(order_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE order_id IS NOT NULL AND regexp_replace(order_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_replace(order_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> order_id) AS BIGINT) AS padded_count,
       CAST(COUNT(*) FILTER (WHERE order_id IN ('NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>')) AS BIGINT) AS token_count
FROM raw_order_export
UNION ALL
SELECT 'order_date' AS field, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE order_date IS NOT NULL AND regexp_replace(order_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE order_date IS NOT NULL AND regexp_replace(order_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_replace(order_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> order_date) AS BIGINT) AS padded_count,
       CAST(COUNT(*) FILTER (WHERE order_date IN ('NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>')) AS BIGINT) AS token_count
FROM raw_order_export
UNION ALL
SELECT 'customer_id' AS field, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_replace(customer_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> customer_id) AS BIGINT) AS padded_count,
       CAST(COUNT(*) FILTER (WHERE customer_id IN ('NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>')) AS BIGINT) AS token_count
FROM raw_order_export
UNION ALL
SELECT 'product' AS field, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE product IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE product IS NOT NULL AND regexp_replace(product, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE product IS NOT NULL AND regexp_replace(product, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_replace(product, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> product) AS BIGINT) AS padded_count,
       CAST(COUNT(*) FILTER (WHERE product IN ('NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>')) AS BIGINT) AS token_count
FROM raw_order_export
UNION ALL
SELECT 'quantity' AS field, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE quantity IS NOT NULL AND regexp_replace(quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE quantity IS NOT NULL AND regexp_replace(quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_replace(quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> quantity) AS BIGINT) AS padded_count,
       CAST(COUNT(*) FILTER (WHERE quantity IN ('NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>')) AS BIGINT) AS token_count
FROM raw_order_export
UNION ALL
SELECT 'unit_price' AS field, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE unit_price IS NOT NULL AND regexp_replace(unit_price, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE unit_price IS NOT NULL AND regexp_replace(unit_price, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_replace(unit_price, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> unit_price) AS BIGINT) AS padded_count,
       CAST(COUNT(*) FILTER (WHERE unit_price IN ('NA', 'N/A', 'n/a', '#N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>')) AS BIGINT) AS token_count
FROM raw_order_export
