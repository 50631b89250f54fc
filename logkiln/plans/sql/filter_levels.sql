-- uses: parsed
SELECT file_id, line_no, date, time, pid, tid, level, component, content FROM parsed
WHERE level IN ('V', 'D', 'I', 'W', 'E')
