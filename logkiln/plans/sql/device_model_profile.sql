-- uses: anylevel
WITH per_file AS (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE level IN ('E', 'F', 'A')) AS errors
  FROM anylevel GROUP BY file_id)
SELECT lower(trim(f.device_model)) AS device_model, count(DISTINCT f.device_id) AS devices, count(*) AS files,
  CAST(coalesce(sum(p.lines), 0) AS BIGINT) AS lines, CAST(coalesce(sum(p.errors), 0) AS BIGINT) AS errors,
  CASE WHEN coalesce(sum(p.lines), 0) = 0 THEN NULL ELSE coalesce(sum(p.errors), 0)::DOUBLE / sum(p.lines) END AS error_share
FROM log_files f LEFT JOIN per_file p USING (file_id) GROUP BY 1
