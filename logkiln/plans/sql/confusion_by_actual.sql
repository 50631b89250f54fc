-- uses: baseline
SELECT a.actual,
  count(b.level) FILTER (WHERE b.predicted_level = 'V') AS "V", count(b.level) FILTER (WHERE b.predicted_level = 'D') AS "D",
  count(b.level) FILTER (WHERE b.predicted_level = 'I') AS "I", count(b.level) FILTER (WHERE b.predicted_level = 'W') AS "W",
  count(b.level) FILTER (WHERE b.predicted_level = 'E') AS "E"
FROM (VALUES ('V'), ('D'), ('I'), ('W'), ('E')) a(actual) LEFT JOIN baseline b ON b.level = a.actual
GROUP BY a.actual
