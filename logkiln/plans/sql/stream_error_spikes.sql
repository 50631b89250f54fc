-- uses: timed
SELECT device_id, window_start, errors FROM (
  SELECT device_id, time_bucket(INTERVAL 10 MINUTE, line_time) AS window_start, count(*) AS errors
  FROM timed WHERE level IN ('E', 'F', 'A') AND line_time IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2)
WHERE errors >= 50
