-- uses: parsed
WITH per_line AS (
  SELECT file_id, line_no, count(*) AS n, bool_or(level <> '') AS parsed,
    bool_or(coalesce(starts_with(value, '--------- beginning of'), false)) AS banner,
    bool_or(value IS NULL OR trim(value) = '') AS blank
  FROM parsed GROUP BY file_id, line_no)
SELECT f.file_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(p.line_no) AS lines,
  count(*) FILTER (WHERE p.parsed) AS parsed, count(*) FILTER (WHERE p.banner) AS banners,
  count(*) FILTER (WHERE p.blank) AS blank
FROM log_files f LEFT JOIN per_line p USING (file_id) GROUP BY f.file_id
