-- uses: timed_kept hourly
WITH r AS (
  SELECT hour, level, row_number() OVER (PARTITION BY level ORDER BY hour) AS pos,
    count(*) OVER f AS n, sum(count) OVER f AS s, sum(count * count) OVER f AS q, count
  FROM hourly WINDOW f AS (PARTITION BY level ORDER BY hour ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
b AS (SELECT * FROM r WHERE n > 1 AND n * count > s AND 4 * CAST(n * count - s AS HUGEINT) * (n * count - s) * (n - 1) > CAST(n AS HUGEINT) * (n * q - s * s)),
p AS (SELECT date_trunc('hour', line_time) AS hour, level, component, count(*) AS k FROM timed_kept WHERE line_time IS NOT NULL GROUP BY ALL),
v AS (SELECT b.hour, b.level, p.component, b.n - 1 AS m, sum(CASE WHEN r.pos = b.pos THEN k ELSE 0 END) AS lines, sum(CASE WHEN r.pos < b.pos THEN k ELSE 0 END) AS before
      FROM b JOIN r ON r.level = b.level AND r.pos BETWEEN b.pos - 5 AND b.pos JOIN p ON p.level = r.level AND p.hour = r.hour GROUP BY ALL)
SELECT hour, level, CAST(row_number() OVER (PARTITION BY hour, level ORDER BY lines * m - before DESC, component) AS INTEGER) AS rank,
  component, CAST(lines AS BIGINT) AS lines, lines - before / m AS rise
FROM v WHERE lines * m > before QUALIFY rank <= 3
