WITH d AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, value FROM log_lines),
n AS (SELECT f.file_id, f.file_name, f.device_id, f.uploaded_at, count(d.line_no) AS n
      FROM log_files f LEFT JOIN d USING (file_id) GROUP BY ALL),
p AS (SELECT a.file_id AS fa, b.file_id AS fb, a.n AS na, b.n AS nb, a.uploaded_at AS ua, b.uploaded_at AS ub
      FROM n a JOIN n b ON a.file_name = b.file_name AND a.device_id IS NOT DISTINCT FROM b.device_id
       AND a.file_id <> b.file_id AND a.n = b.n),
m AS (SELECT p.fa, p.fb, p.na, p.ua, p.ub,
        (SELECT count(*) FROM d x JOIN d y ON x.line_no = y.line_no AND x.value IS NOT DISTINCT FROM y.value
         WHERE x.file_id = p.fa AND y.file_id = p.fb) AS matched
      FROM p),
dropped AS (SELECT DISTINCT fa AS file_id FROM m WHERE matched = na AND (ub < ua OR (ub = ua AND fb < fa)))
SELECT file_id, line_no, value FROM d WHERE file_id NOT IN (SELECT file_id FROM dropped)
