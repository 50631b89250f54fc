-- uses: anylevel
SELECT component, count(*) AS lines,
  count(*) FILTER (WHERE level = 'V') AS n_v, count(*) FILTER (WHERE level = 'D') AS n_d,
  count(*) FILTER (WHERE level = 'I') AS n_i, count(*) FILTER (WHERE level = 'W') AS n_w,
  count(*) FILTER (WHERE level = 'E') AS n_e, count(*) FILTER (WHERE level = 'F') AS n_f,
  count(*) FILTER (WHERE level = 'A') AS n_a,
  (count(*) FILTER (WHERE level IN ('W', 'E', 'F', 'A')))::DOUBLE / count(*) AS error_share
FROM anylevel GROUP BY component
