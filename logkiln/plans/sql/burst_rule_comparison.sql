-- uses: timed_kept
WITH u AS (
  SELECT CAST(m AS INTEGER) AS slot_minutes, level, time_bucket(to_minutes(m), line_time, TIMESTAMP '2000-01-01') AS slot, count(*) AS count
  FROM timed_kept, (SELECT unnest([15, 60, 360]) AS m) WHERE line_time IS NOT NULL GROUP BY ALL),
w AS (
  SELECT *, 6 AS window_rows, count(*) OVER f AS n, sum(count) OVER f AS s, sum(count * count) OVER f AS q
  FROM u WINDOW f AS (PARTITION BY slot_minutes, level ORDER BY slot ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
  UNION ALL
  SELECT *, 24, count(*) OVER f, sum(count) OVER f, sum(count * count) OVER f
  FROM u WINDOW f AS (PARTITION BY slot_minutes, level ORDER BY slot ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)),
k AS (
  SELECT *, h / 2 AS multiplier,
    n * count > s AND 4 * CAST(n * count - s AS HUGEINT) * (n * count - s) * (n - 1) > h * h * CAST(n AS HUGEINT) * (n * q - s * s) AS burst
  FROM w, (SELECT unnest([1, 2, 4]) AS h) WHERE n > 1)
SELECT slot_minutes, window_rows, multiplier, level, count(*) AS rated_rows, count(*) FILTER (burst) AS bursts,
  CAST(coalesce(sum(count) FILTER (burst), 0) AS BIGINT) AS burst_lines
FROM k GROUP BY ALL
