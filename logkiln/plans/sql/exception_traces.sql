-- uses: anylevel
WITH o AS (
  SELECT file_id, line_no, level, pid, tid, content,
    starts_with(content, 'at ') AND ends_with(value, chr(9) || content) AS frame
  FROM anylevel),
runs AS (
  SELECT file_id, pid, tid, min(line_no) AS first_no, count(*) AS frames
  FROM (SELECT file_id, pid, tid, line_no,
          line_no - row_number() OVER (PARTITION BY file_id, pid, tid ORDER BY line_no) AS run
        FROM o WHERE frame)
  GROUP BY file_id, pid, tid, run)
SELECT o.file_id, o.line_no,
  regexp_extract(content, '^((?:[A-Za-z_$][A-Za-z0-9_$]*\.)+[A-Za-z_$][A-Za-z0-9_$]*(?:Exception|Error)):', 1) AS exception_class,
  regexp_extract(content, '^[^:]*: ?(.*)$', 1) AS message,
  CAST(coalesce(runs.frames, 0) AS INTEGER) AS frames
FROM o LEFT JOIN runs ON runs.file_id = o.file_id AND runs.pid = o.pid AND runs.tid = o.tid AND runs.first_no = o.line_no + 1
WHERE o.level = 'E' AND exception_class <> ''
