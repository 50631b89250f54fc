-- uses: kept
SELECT component, count(*) AS est_lines FROM kept GROUP BY component
HAVING count(*) >= 0.01 * (SELECT count(*) FROM kept)
