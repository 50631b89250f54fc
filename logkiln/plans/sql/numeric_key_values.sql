-- uses: numbers
SELECT file_id, line_no, key, number FROM numbers WHERE value_type IN ('number', 'boolean')
