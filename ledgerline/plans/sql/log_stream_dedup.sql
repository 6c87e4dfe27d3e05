WITH r AS (
    SELECT line_no, received_at, line, row_number() OVER (PARTITION BY line ORDER BY line_no) AS rk
    FROM api_log_lines
    WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
)
SELECT line_no, received_at, line FROM r WHERE rk = 1
