-- uses: timed
SELECT device_id, gap_start, gap_end, epoch_us(gap_end) / 60000000.0 - epoch_us(gap_start) / 60000000.0 AS gap_minutes
FROM (
  SELECT device_id, line_time AS gap_start, lead(line_time) OVER (PARTITION BY device_id ORDER BY line_time) AS gap_end
  FROM (SELECT DISTINCT device_id, line_time FROM timed WHERE line_time IS NOT NULL AND device_id IS NOT NULL))
WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 30 * 60000000
