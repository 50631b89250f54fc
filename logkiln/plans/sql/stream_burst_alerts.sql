-- uses: hourly
WITH r AS (
  SELECT hour, level, count,
    avg(count) OVER f AS rolling_mean, stddev_samp(count) OVER f AS rolling_stddev,
    count(*) OVER f AS n, sum(count) OVER f AS s, sum(count * count) OVER f AS q
  FROM hourly
  WINDOW f AS (PARTITION BY level ORDER BY hour ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT hour, level, count, rolling_mean, rolling_stddev FROM r
WHERE n > 1 AND n * count - s > 0
  AND 4 * CAST(n * count - s AS HUGEINT) * (n * count - s) * (n - 1) > CAST(n AS HUGEINT) * (n * q - s * s)
