-- uses: timed
SELECT device_id, component, line_time, old_pid, new_pid, file_id, line_no FROM (
  SELECT device_id, component, line_time, file_id, line_no, pid AS new_pid,
    lag(pid) OVER (PARTITION BY device_id, component ORDER BY line_time, file_id, line_no) AS old_pid
  FROM timed WHERE pid IS NOT NULL AND line_time IS NOT NULL AND device_id IS NOT NULL)
WHERE old_pid IS NOT NULL AND old_pid <> new_pid
