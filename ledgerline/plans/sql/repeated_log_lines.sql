SELECT MIN(line_no) AS first_line_no, CAST(COUNT(*) AS BIGINT) AS copies, MAX(received_at) AS last_received_at
FROM api_log_lines
WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
GROUP BY line HAVING COUNT(*) >= 2 ORDER BY first_line_no
