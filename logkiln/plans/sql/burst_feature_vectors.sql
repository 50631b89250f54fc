-- uses: flags
SELECT hour, level, anomaly,
  [CAST(prev_count AS DOUBLE), CAST(prev_5_count AS DOUBLE), rolling_mean, rolling_stddev,
   CAST(minute(hour) AS DOUBLE), CAST(day(hour) AS DOUBLE), CAST(month(hour) AS DOUBLE)] AS features
FROM flags
