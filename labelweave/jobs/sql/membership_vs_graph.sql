WITH valid_members AS (
  SELECT file_name, line_no,
         CAST(regexp_extract(line, '^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]', 1) AS BIGINT) AS label,
         regexp_replace(regexp_extract(line, '^[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]([\s\S]*)$', 1), '[ \t\n\x0B\f\r]+$', '') AS node
  FROM membership_lines
  WHERE regexp_matches(line, '^[+-]?[0-9]+[ \t\n\x0B\f\r]')
    AND TRY_CAST(regexp_extract(line, '^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]', 1) AS BIGINT) IS NOT NULL
    AND regexp_replace(regexp_extract(line, '^[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]([\s\S]*)$', 1), '[ \t\n\x0B\f\r]+$', '') <> ''),
members AS (
  SELECT arg_max(label, (file_name, line_no)) AS label, node FROM valid_members GROUP BY node), edges AS (
  SELECT src, dst, CAST(weight AS DECIMAL(28,12)) AS weight
  FROM name_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
    AND NOT isnan(weight) AND NOT isinf(weight)), nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT coalesce(m.node, n.node) AS node, m.node IS NOT NULL AS in_membership, n.node IS NOT NULL AS in_graph
FROM members m FULL OUTER JOIN nodes n ON m.node = n.node
WHERE m.node IS NULL OR n.node IS NULL
