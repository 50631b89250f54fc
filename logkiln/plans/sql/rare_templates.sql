-- uses: kept
SELECT template, lines, ex.file_id AS file_id, ex.line_no AS line_no FROM (
  SELECT regexp_replace(content, '[0-9]+', '#', 'g') AS template, count(*) AS lines,
    min({'file_id': file_id, 'line_no': line_no}) AS ex
  FROM kept GROUP BY 1)
WHERE lines < 5
