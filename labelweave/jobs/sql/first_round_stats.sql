WITH edges AS (
  SELECT src, dst, CAST(weight AS DECIMAL(28,12)) AS weight
  FROM name_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
    AND NOT isnan(weight) AND NOT isinf(weight)), nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges), ranks AS (SELECT node, CAST(row_number() OVER (ORDER BY node) - 1 AS BIGINT) AS label FROM nodes),
votes AS (SELECT e.src AS node, r.label, CAST(sum(e.weight) AS DECIMAL(38,12)) AS score
          FROM edges e JOIN ranks r ON e.dst = r.node GROUP BY e.src, r.label),
top AS (SELECT node, max(score) AS top FROM votes GROUP BY node),
picked AS (SELECT v.node, min(v.label) AS label, max(v.score) AS score, count(*) > 1 AS tied
           FROM votes v JOIN top t ON v.node = t.node AND v.score = t.top GROUP BY v.node)
SELECT CAST(1 AS INTEGER) AS round, count(*) AS n_nodes,
       count(*) FILTER (WHERE p.label IS NOT NULL AND p.label <> r.label) AS n_changed,
       CAST(count(*) FILTER (WHERE p.label IS NOT NULL AND p.label <> r.label) AS DOUBLE) / count(*) AS change_ratio,
       CAST(count(*) FILTER (WHERE p.label IS NOT NULL AND p.label <> r.label) AS DOUBLE) / count(*) <= 0.025 AS converged
FROM ranks r LEFT JOIN picked p ON p.node = r.node
