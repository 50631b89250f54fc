-- uses: timed
SELECT file_id, line_no, line_time, epoch_ms(ahead) - epoch_ms(line_time) AS lateness_ms FROM (
  SELECT file_id, line_no, line_time,
    max(line_time) OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM timed WHERE line_time IS NOT NULL)
WHERE ahead IS NOT NULL AND line_time < ahead
