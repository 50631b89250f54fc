-- uses: tokens
SELECT file_id, line_no, tokens FROM tokens
