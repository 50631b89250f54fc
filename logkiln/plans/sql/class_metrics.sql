-- uses: baseline
WITH c AS (
  SELECT l.level,
    count(b.level) FILTER (WHERE b.level = l.level AND b.predicted_level = l.level) AS tp,
    count(b.level) FILTER (WHERE b.level <> l.level AND b.predicted_level = l.level) AS fp,
    count(b.level) FILTER (WHERE b.level = l.level AND b.predicted_level <> l.level) AS fn,
    count(b.level) FILTER (WHERE b.level <> l.level AND b.predicted_level <> l.level) AS tn
  FROM (VALUES ('V'), ('D'), ('I'), ('W'), ('E')) l(level), baseline b GROUP BY l.level),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall FROM c)
SELECT level, tp, fp, fn, tn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
