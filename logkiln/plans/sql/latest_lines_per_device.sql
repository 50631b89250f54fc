-- uses: timed
SELECT device_id, CAST(rank AS INTEGER) AS rank, file_id, line_no, line_time, level, component, content FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY line_time DESC, file_id DESC, line_no DESC) AS rank
  FROM timed WHERE line_time IS NOT NULL AND device_id IS NOT NULL)
WHERE rank <= 20
