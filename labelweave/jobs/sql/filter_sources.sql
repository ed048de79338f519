WITH corpus AS (
  SELECT DISTINCT ON (file_name, line_no)
         regexp_replace(file_name, '(?s)\.(txt|TXT).*$', '') AS source, file_name, line_no, text, file_modified
  FROM novel_lines)
SELECT source, file_name, line_no, text FROM corpus WHERE starts_with(source, 'Lanmo')
