-- uses: rolling
SELECT hour, level, count, prev_count, prev_5_count FROM rolling
