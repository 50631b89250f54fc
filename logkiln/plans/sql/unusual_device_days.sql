-- uses: timed dropped
WITH t AS (SELECT device_id, CAST(line_time AS DATE) AS day, component, level, count(*) AS n FROM timed
      WHERE line_time IS NOT NULL AND device_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM dropped) GROUP BY ALL),
d AS (SELECT device_id, day, sum(n) AS lines FROM t GROUP BY ALL),
k AS (SELECT device_id, component, level, sum(n) AS usual FROM t GROUP BY ALL),
s AS (SELECT device_id, sum(usual) AS total, count(*) - 1 AS df FROM k GROUP BY ALL),
c AS (SELECT device_id, day, component, level, lines, total, df, usual, coalesce(n, 0) AS n,
        lines * usual / total AS here, (total - lines) * usual / total AS there
      FROM d JOIN k USING (device_id) JOIN s USING (device_id) LEFT JOIN t USING (device_id, day, component, level)),
x AS (SELECT device_id, day, lines, total > lines AND df > 0 AS rated, df,
        sum(CASE WHEN total > lines THEN (n - here) ** 2 / here + (usual - n - there) ** 2 / there END) AS square,
        max({'part': CAST(n * total - lines * usual AS DOUBLE) ** 2 / usual, 'component': component, 'level': level})
          FILTER (n * total > lines * usual) AS top
      FROM c GROUP BY ALL)
SELECT device_id, day, CAST(lines AS BIGINT) AS lines, CASE WHEN rated THEN (square - df) / sqrt(2 * df) END AS score,
  CASE WHEN rated THEN top.component END AS component, CASE WHEN rated THEN top.level END AS level
FROM x
