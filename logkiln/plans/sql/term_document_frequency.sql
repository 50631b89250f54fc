-- uses: terms
SELECT term, count(*) AS lines, CAST(sum(tf) AS BIGINT) AS occurrences FROM terms GROUP BY term
