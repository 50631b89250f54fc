-- uses: anylevel
WITH f AS (SELECT *, CASE WHEN regexp_full_match(file_name, '.*_main_[0-9]{8}.*', 's') AND len(string_split(file_name, '_main_')) = 2
                          THEN string_split(file_name, '_main_') END AS parts FROM log_files),
r AS (SELECT file_id, capture_year AS old_year, TRY_CAST(substr(parts[2], 5, 2) AS INTEGER) AS month,
        coalesce(device_id, (SELECT CASE WHEN count(DISTINCT g.device_id) = 1 THEN min(g.device_id) END FROM f g WHERE g.parts[1] = f.parts[1])) AS device_id,
        coalesce(capture_year, CAST(substr(parts[2], 1, 4) AS INTEGER)) AS capture_year FROM f)
SELECT r.file_id, r.device_id, r.capture_year, count(a.line_no) AS lines,
  count(a.line_no) FILTER (old_year IS NULL AND try_strptime(
    CAST(r.capture_year + CASE WHEN month - CAST(substr(a.date, 1, 2) AS INTEGER) > 6 THEN 1 ELSE 0 END AS VARCHAR)
    || '-' || a.date || ' ' || a.time, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL) AS redated_lines
FROM r LEFT JOIN anylevel a USING (file_id) GROUP BY ALL HAVING true
