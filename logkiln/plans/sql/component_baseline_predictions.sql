-- uses: baseline
SELECT file_id, line_no, level, predicted_level FROM baseline
