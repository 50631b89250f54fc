-- uses: timed_kept
WITH c AS (
  SELECT device_id, date_trunc('hour', line_time) AS hour, level, count(*) AS count
  FROM timed_kept WHERE line_time IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (
  SELECT device_id, hour, level, count,
    lag(count, 1) OVER w AS prev_count, lag(count, 5) OVER w AS prev_5_count,
    avg(count) OVER f AS rolling_mean, stddev_samp(count) OVER f AS rolling_stddev,
    count(*) OVER f AS n, sum(count) OVER f AS s, sum(count * count) OVER f AS q
  FROM c
  WINDOW w AS (PARTITION BY device_id, level ORDER BY hour),
         f AS (PARTITION BY device_id, level ORDER BY hour ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT device_id, hour, level, count, prev_count, coalesce(prev_5_count, 0) AS prev_5_count, rolling_mean,
  rolling_stddev,
  CAST((n * count - s > 0 AND 4 * CAST(n * count - s AS HUGEINT) * (n * count - s) * (n - 1)
        > CAST(n AS HUGEINT) * (n * q - s * s)) AS INTEGER) AS anomaly
FROM r WHERE n > 1
