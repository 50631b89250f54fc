-- uses: pairs
SELECT k.file_id, k.line_no, k.level, k.component, k.content, CAST(p.n AS INTEGER) AS pairs
FROM kept k JOIN (SELECT file_id, line_no, count(*) AS n FROM pairs GROUP BY ALL) p USING (file_id, line_no)
