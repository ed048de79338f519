WITH lines AS (
  SELECT file_name, line_no, line, instr(line, ' ') AS sp FROM adjacency_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')),
split AS (
  SELECT *, CASE WHEN sp > 0 THEN substr(line, 1, sp - 1) END AS src,
            CASE WHEN sp > 0 THEN substr(line, sp + 1) END AS rest FROM lines),
listed AS (
  SELECT *, starts_with(rest, '[') AND ends_with(rest, ']') AND length(rest) >= 2 AS bracketed,
         list_transform(
           list_filter(string_split(substr(rest, 2, length(rest) - 2), '|'), lambda x: x <> ''),
           lambda x: {'name': CASE WHEN instr(x, ',') > 0 THEN substr(x, 1, instr(x, ',') - 1) END,
                      'wt': CASE WHEN instr(x, ',') > 0 THEN substr(x, instr(x, ',') + 1) END}) AS parsed
  FROM split),
checked AS (
  SELECT *,
    CASE WHEN sp = 0 THEN 'no space after the name'
         WHEN src = '' THEN 'empty name'
         WHEN NOT bracketed THEN 'list not in brackets'
         WHEN NOT coalesce(list_bool_and(list_transform(parsed, lambda y: y.name IS NOT NULL)), true) THEN 'piece without a comma'
         WHEN NOT coalesce(list_bool_and(list_transform(parsed, lambda y: y.name <> '')), true) THEN 'piece with an empty name'
         WHEN NOT coalesce(list_bool_and(list_transform(parsed, lambda y:
                coalesce(regexp_full_match(y.wt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND TRY_CAST(y.wt AS DECIMAL(28,12)) IS NOT NULL, false))), true)
              THEN 'weight is not a finite number'
    END AS reason
  FROM listed)
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
