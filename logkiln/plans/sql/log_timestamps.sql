-- uses: timed
SELECT file_id, line_no, line_time, CAST(minute(line_time) AS INTEGER) AS minute,
  CAST(day(line_time) AS INTEGER) AS day, CAST(month(line_time) AS INTEGER) AS month
FROM timed
