-- uses: timed
SELECT file_id, line_no, device_id, line_time, level, component, content FROM timed WHERE level IN ('F', 'A')
