-- uses: terms
WITH df AS (SELECT term, count(*) AS df FROM terms GROUP BY term),
n AS (SELECT count(*) AS n FROM clean)
SELECT t.file_id, t.line_no, t.term, t.tf, ln((n.n + 1.0) / (df.df + 1.0)) + 1 AS idf,
  t.tf * (ln((n.n + 1.0) / (df.df + 1.0)) + 1) AS weight
FROM terms t JOIN df USING (term), n
