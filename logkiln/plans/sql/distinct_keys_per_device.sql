-- uses: pairs
SELECT f.device_id, count(DISTINCT (p.file_id, p.line_no)) AS lines_with_pairs, count(DISTINCT p.key) AS keys
FROM pairs p JOIN log_files f USING (file_id) WHERE f.device_id IS NOT NULL GROUP BY f.device_id
