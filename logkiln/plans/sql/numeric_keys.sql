-- uses: numbers
SELECT CAST(row_number() OVER (ORDER BY lines DESC, key) AS INTEGER) AS rank, key, lines
FROM (SELECT key, count(*) AS lines FROM numbers WHERE value_type IN ('number', 'boolean') GROUP BY key)
ORDER BY lines DESC, key LIMIT 100
