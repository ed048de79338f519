WITH lines AS (
  SELECT file_name, line_no, line, instr(line, ' ') AS sp FROM label_state_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')),
split AS (
  SELECT *, CASE WHEN sp > 0 THEN substr(line, 1, sp - 1) END AS node,
            CASE WHEN sp > 0 THEN substr(line, sp + 1) END AS rest FROM lines),
split2 AS (
  SELECT *, CASE WHEN instr(rest, ',') > 0 THEN substr(rest, 1, instr(rest, ',') - 1) END AS label_text,
            CASE WHEN instr(rest, ',') > 0 THEN substr(rest, instr(rest, ',') + 1) END AS list_text FROM split),
listed AS (
  SELECT *, starts_with(list_text, '[') AND ends_with(list_text, ']') AND length(list_text) >= 2 AS bracketed,
         list_transform(
           list_filter(string_split(substr(list_text, 2, length(list_text) - 2), '|'), lambda x: x <> ''),
           lambda x: {'name': CASE WHEN instr(x, ',') > 0 THEN substr(x, 1, instr(x, ',') - 1) END,
                      'wt': CASE WHEN instr(x, ',') > 0 THEN substr(x, instr(x, ',') + 1) END}) AS parsed
  FROM split2),
checked AS (
  SELECT *,
    CASE WHEN sp = 0 OR node = '' OR label_text IS NULL THEN false
         WHEN NOT regexp_full_match(label_text, '[+-]?[0-9]+') OR TRY_CAST(label_text AS BIGINT) IS NULL THEN false
         WHEN NOT bracketed THEN false
         WHEN NOT coalesce(list_bool_and(list_transform(parsed, lambda y:
                coalesce(y.name <> '' AND regexp_full_match(y.wt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND TRY_CAST(y.wt AS DECIMAL(28,12)) IS NOT NULL, false))), true) THEN false
         ELSE true END AS ok
  FROM listed),
valid AS (SELECT file_name, line_no, node, CAST(label_text AS BIGINT) AS label, parsed FROM checked WHERE ok),
records AS (
  SELECT node, arg_max(label, (file_name, line_no)) AS label, arg_max(parsed, (file_name, line_no)) AS parsed,
         max((file_name, line_no)) AS pos
  FROM valid GROUP BY node), valid_members AS (
  SELECT file_name, line_no,
         CAST(regexp_extract(line, '^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]', 1) AS BIGINT) AS label,
         regexp_replace(regexp_extract(line, '^[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]([\s\S]*)$', 1), '[ \t\n\x0B\f\r]+$', '') AS node
  FROM membership_lines
  WHERE regexp_matches(line, '^[+-]?[0-9]+[ \t\n\x0B\f\r]')
    AND TRY_CAST(regexp_extract(line, '^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]', 1) AS BIGINT) IS NOT NULL
    AND regexp_replace(regexp_extract(line, '^[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]([\s\S]*)$', 1), '[ \t\n\x0B\f\r]+$', '') <> ''),
members AS (
  SELECT arg_max(label, (file_name, line_no)) AS label, node FROM valid_members GROUP BY node),
j AS (SELECT r.node, r.label AS la, m.label AS lb FROM records r JOIN members m ON r.node = m.node),
cells AS (SELECT la, lb, CAST(count(*) AS DOUBLE) AS nij FROM j GROUP BY la, lb),
pa AS (SELECT la, sum(nij) AS ai FROM cells GROUP BY la),
pb AS (SELECT lb, sum(nij) AS bj FROM cells GROUP BY lb),
t AS (SELECT (SELECT sum(nij * (nij - 1) / 2) FROM cells) AS s,
             (SELECT sum(ai * (ai - 1) / 2) FROM pa) AS sa,
             (SELECT sum(bj * (bj - 1) / 2) FROM pb) AS sb,
             (SELECT count(*) FROM j) AS n,
             (SELECT count(*) FROM pa) AS state_labels,
             (SELECT count(*) FROM pb) AS membership_labels)
SELECT n AS nodes, state_labels, membership_labels,
       CASE WHEN n * (n - 1) / 2 = 0 OR (sa + sb) / 2 - sa * sb / (n * (n - 1) / 2) = 0 THEN NULL
            ELSE (s - sa * sb / (n * (n - 1) / 2)) / ((sa + sb) / 2 - sa * sb / (n * (n - 1) / 2)) END AS ari
FROM t
