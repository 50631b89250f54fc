-- uses: flags
WITH scored AS (SELECT anomaly AS actual, CAST(count > prev_count AS INTEGER) AS prediction FROM flags)
SELECT p.prediction, count(s.actual) FILTER (WHERE s.actual = 0) AS actual_0,
  count(s.actual) FILTER (WHERE s.actual = 1) AS actual_1
FROM (VALUES (0), (1)) p(prediction) LEFT JOIN scored s USING (prediction) GROUP BY p.prediction
