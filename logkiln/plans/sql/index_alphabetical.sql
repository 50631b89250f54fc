-- uses: kept
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT 'level' AS field, level AS value FROM kept
      UNION SELECT DISTINCT 'component', component FROM kept)
