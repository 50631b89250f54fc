-- uses: hourly
WITH r AS (
  SELECT hour, level, count,
    count(*) OVER f AS n, sum(count) OVER f AS s, sum(count * count) OVER f AS q
  FROM hourly
  WINDOW f AS (PARTITION BY level ORDER BY hour ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
hit AS (
  SELECT hour, level, count FROM r
  WHERE n > 1 AND n * count - s > 0
    AND 4 * CAST(n * count - s AS HUGEINT) * (n * count - s) * (n - 1) > CAST(n AS HUGEINT) * (n * q - s * s)),
g AS (
  SELECT *, hour - to_hours(CAST(row_number() OVER (PARTITION BY level ORDER BY hour) AS BIGINT)) AS grp FROM hit)
SELECT level, min(hour) AS start_hour, max(hour) AS end_hour, CAST(count(*) AS INTEGER) AS hours,
  CAST(sum(count) AS BIGINT) AS lines
FROM g GROUP BY level, grp
