-- uses: rolling
SELECT hour, level, count, rolling_mean, rolling_stddev FROM rolling
