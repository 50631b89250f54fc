-- uses: timed
SELECT file_id, line_no, device_id, date, time, pid, tid, level, component, content, line_time FROM timed
