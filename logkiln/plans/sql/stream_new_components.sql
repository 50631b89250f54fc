-- uses: timed
SELECT component, f.line_time AS first_time, f.file_id AS file_id, f.line_no AS line_no, lines FROM (
  SELECT component, min({'line_time': line_time, 'file_id': file_id, 'line_no': line_no}) AS f, count(*) AS lines
  FROM timed WHERE line_time IS NOT NULL GROUP BY component)
