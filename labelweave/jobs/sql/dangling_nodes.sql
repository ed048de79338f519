WITH edges AS (
  SELECT src, dst, CAST(weight AS DECIMAL(28,12)) AS weight
  FROM name_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
    AND NOT isnan(weight) AND NOT isinf(weight)), nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
o AS (SELECT src AS node, count(*) AS od, sum(weight) AS os, count(*) FILTER (WHERE src = dst) AS sl FROM edges GROUP BY src),
i AS (SELECT dst AS node, count(*) AS idg, sum(weight) AS ins FROM edges GROUP BY dst),
degrees AS (
  SELECT n.node, coalesce(od, 0) AS out_degree, coalesce(idg, 0) AS in_degree,
         CAST(coalesce(os, 0) AS DECIMAL(38,12)) AS out_strength,
         CAST(coalesce(ins, 0) AS DECIMAL(38,12)) AS in_strength, coalesce(sl, 0) AS self_loops
  FROM nodes n LEFT JOIN o USING (node) LEFT JOIN i USING (node))
SELECT node, out_degree > 0 AS has_out, in_degree > 0 AS has_in FROM degrees WHERE out_degree = 0 OR in_degree = 0
