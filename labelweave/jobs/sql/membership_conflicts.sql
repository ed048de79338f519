WITH valid_members AS (
  SELECT file_name, line_no,
         CAST(regexp_extract(line, '^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]', 1) AS BIGINT) AS label,
         regexp_replace(regexp_extract(line, '^[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]([\s\S]*)$', 1), '[ \t\n\x0B\f\r]+$', '') AS node
  FROM membership_lines
  WHERE regexp_matches(line, '^[+-]?[0-9]+[ \t\n\x0B\f\r]')
    AND TRY_CAST(regexp_extract(line, '^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]', 1) AS BIGINT) IS NOT NULL
    AND regexp_replace(regexp_extract(line, '^[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]([\s\S]*)$', 1), '[ \t\n\x0B\f\r]+$', '') <> ''),
members AS (
  SELECT arg_max(label, (file_name, line_no)) AS label, node FROM valid_members GROUP BY node)
SELECT node, list_sort(list_distinct(list(label))) AS labels, arg_max(label, (file_name, line_no)) AS kept_label
FROM valid_members GROUP BY node HAVING count(DISTINCT label) > 1
