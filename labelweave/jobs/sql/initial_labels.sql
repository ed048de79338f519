WITH edges AS (
  SELECT src, dst, CAST(weight AS DECIMAL(28,12)) AS weight
  FROM name_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
    AND NOT isnan(weight) AND NOT isinf(weight)), nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges), ranks AS (SELECT node, CAST(row_number() OVER (ORDER BY node) - 1 AS BIGINT) AS label FROM nodes)
SELECT node, label FROM ranks
