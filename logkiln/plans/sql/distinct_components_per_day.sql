-- uses: timed
SELECT CAST(line_time AS DATE) AS day, count(*) AS lines, count(DISTINCT component) AS components
FROM timed WHERE line_time IS NOT NULL GROUP BY 1
