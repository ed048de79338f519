WITH edges AS (
  SELECT src, dst, CAST(weight AS DECIMAL(28,12)) AS weight
  FROM name_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
    AND NOT isnan(weight) AND NOT isinf(weight))
SELECT src, dst, weight FROM edges
