-- uses: flags
SELECT hour, level, count, prev_count, prev_5_count, rolling_mean, rolling_stddev, anomaly FROM flags
