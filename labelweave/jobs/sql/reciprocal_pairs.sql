WITH edges AS (
  SELECT src, dst, CAST(weight AS DECIMAL(28,12)) AS weight
  FROM name_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
    AND NOT isnan(weight) AND NOT isinf(weight)),
m AS (SELECT src, dst, sum(weight) AS w FROM edges WHERE src <> dst GROUP BY src, dst)
SELECT f.src AS a, f.dst AS b, CAST(f.w AS DECIMAL(38,12)) AS w_ab, CAST(r.w AS DECIMAL(38,12)) AS w_ba
FROM m f JOIN m r ON f.src = r.dst AND f.dst = r.src WHERE f.src < f.dst
