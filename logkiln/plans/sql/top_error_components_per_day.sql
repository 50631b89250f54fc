-- uses: timed
SELECT day, CAST(rank AS INTEGER) AS rank, component, errors FROM (
  SELECT CAST(line_time AS DATE) AS day, component, count(*) AS errors,
    row_number() OVER (PARTITION BY CAST(line_time AS DATE) ORDER BY count(*) DESC, component) AS rank
  FROM timed WHERE level = 'E' AND line_time IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 10
