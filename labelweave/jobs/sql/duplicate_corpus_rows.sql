SELECT 'repeated_row' AS kind, file_name, line_no, count(*) AS copies
FROM novel_lines GROUP BY file_name, line_no HAVING count(*) > 1
UNION ALL
SELECT 'repeated_text', file_name, min(line_no), count(DISTINCT line_no)
FROM novel_lines WHERE text <> '' GROUP BY file_name, text HAVING count(DISTINCT line_no) > 1
