-- uses: kept
SELECT regexp_replace(content, '[0-9]+', '#', 'g') AS template, count(*) AS lines,
  count(DISTINCT component) AS components, list_sort(list_distinct(list(level))) AS levels
FROM kept GROUP BY 1
