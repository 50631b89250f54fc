-- uses: clean
SELECT file_id, line_no,
  CASE WHEN len(tokens) < 2 THEN []::VARCHAR[]
       ELSE list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) END AS bigrams
FROM clean
