-- uses: kept
SELECT component, count(*) AS lines,
  CAST(row_number() OVER (ORDER BY count(*) DESC, component) - 1 AS INTEGER) AS idx
FROM kept GROUP BY component
