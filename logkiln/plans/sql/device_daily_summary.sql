-- uses: timed
SELECT device_id, CAST(line_time AS DATE) AS day, count(*) AS lines,
  count(*) FILTER (WHERE level IN ('E', 'F', 'A')) AS errors,
  (count(*) FILTER (WHERE level IN ('E', 'F', 'A')))::DOUBLE / count(*) AS error_share,
  min(line_time) AS first_time, max(line_time) AS last_time, count(DISTINCT file_id) AS files
FROM timed WHERE line_time IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2
