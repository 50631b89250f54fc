-- uses: anylevel
SELECT tag, count(*) AS entries
FROM (SELECT DISTINCT ON (entry_id) entry_id, tag FROM scoring_input) e
WHERE tag IS NOT NULL AND tag NOT IN (SELECT component FROM anylevel)
GROUP BY tag
