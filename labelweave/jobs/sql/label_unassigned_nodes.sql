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
    AND NOT isnan(weight) AND NOT isinf(weight)), nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
missing AS (SELECT node FROM nodes WHERE node NOT IN (SELECT node FROM members)),
votes AS (SELECT e.src AS node, m.label, sum(e.weight) AS score
          FROM edges e JOIN members m ON e.dst = m.node WHERE e.src IN (SELECT node FROM missing)
          GROUP BY e.src, m.label),
best AS (SELECT node, arg_min(label, (-score, label)) AS label, max(score) AS score FROM votes GROUP BY node)
SELECT x.node, b.label, CAST(b.score AS DECIMAL(38,12)) AS score FROM missing x LEFT JOIN best b USING (node)
