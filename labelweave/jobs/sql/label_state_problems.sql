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
  FROM valid GROUP BY node),
listings AS (SELECT unnest(parsed).name AS node, pos FROM records),
first_listing AS (SELECT node, min(pos) AS pos FROM listings GROUP BY node)
SELECT 'malformed' AS kind, CASE WHEN sp > 0 THEN substr(line, 1, sp - 1) ELSE line END AS node, file_name, line_no
FROM checked WHERE NOT ok
UNION ALL
SELECT 'duplicate', v.node, v.file_name, v.line_no
FROM valid v JOIN records r ON v.node = r.node WHERE (v.file_name, v.line_no) <> r.pos
UNION ALL
SELECT 'no_record', f.node, f.pos[1], f.pos[2]
FROM first_listing f WHERE f.node NOT IN (SELECT node FROM records)
