-- uses: numbers
SELECT file_id, line_no, key, value, value_type, number FROM numbers
