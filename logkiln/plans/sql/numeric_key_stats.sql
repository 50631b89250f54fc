-- uses: numbers
SELECT key, count(*) AS n, min(number) AS min_value, max(number) AS max_value, avg(number) AS mean,
  stddev_samp(number) AS stddev
FROM numbers WHERE value_type = 'number' AND isfinite(number) GROUP BY key
