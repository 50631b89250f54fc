-- uses: anylevel dropped
WITH g AS (SELECT f.os_build, a.component, count(*) AS lines, count(*) FILTER (a.level IN ('E', 'F', 'A')) AS errors
      FROM anylevel a JOIN log_files f USING (file_id)
      WHERE f.os_build IS NOT NULL AND a.file_id NOT IN (SELECT file_id FROM dropped) GROUP BY 1, 2),
h AS (SELECT *, CAST(sum(lines) OVER c - lines AS BIGINT) AS other_lines, sum(errors) OVER c - errors AS other_errors,
        sum(errors) OVER c / sum(lines) OVER c AS p
      FROM g WINDOW c AS (PARTITION BY component))
SELECT os_build, component, lines, errors, errors / lines AS error_share, other_lines,
  CASE WHEN other_lines > 0 THEN other_errors / other_lines END AS other_error_share,
  CASE WHEN other_lines > 0 AND p > 0 AND p < 1
       THEN (errors / lines - other_errors / other_lines) / sqrt(p * (1 - p) * (1 / lines + 1 / other_lines)) END AS z
FROM h
