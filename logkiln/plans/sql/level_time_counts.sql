-- uses: hourly
SELECT hour, level, count FROM hourly
