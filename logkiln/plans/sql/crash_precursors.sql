-- uses: timed dropped
WITH t AS (SELECT * FROM timed WHERE line_time IS NOT NULL AND device_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM dropped)),
c AS (SELECT component, regexp_replace(content, '[0-9]+', '#', 'g') AS template,
        EXISTS (SELECT 1 FROM t f WHERE f.level IN ('F', 'A') AND f.device_id = t.device_id
                AND f.line_time > t.line_time AND f.line_time <= t.line_time + INTERVAL 60 SECOND) AS near
      FROM t WHERE level NOT IN ('F', 'A'))
SELECT component, template, count(*) AS lines, count(*) FILTER (near) AS followed,
  count(*) FILTER (near) / count(*) AS followed_share,
  count(*) FILTER (near) / count(*) / (SELECT count(*) FILTER (near) / count(*) FROM c) AS lift
FROM c GROUP BY 1, 2 HAVING count(*) FILTER (near) > 0
