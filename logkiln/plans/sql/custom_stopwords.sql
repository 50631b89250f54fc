-- uses: clean
SELECT file_id, line_no, tokens FROM clean
