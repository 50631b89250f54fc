-- uses: timed_kept
SELECT CAST(hour(line_time) AS INTEGER) AS hour_of_day, level, count(*) AS lines,
  count(DISTINCT CAST(line_time AS DATE)) AS days
FROM timed_kept WHERE line_time IS NOT NULL GROUP BY 1, 2
