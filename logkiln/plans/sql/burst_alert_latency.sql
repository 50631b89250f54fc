WITH f AS (
  SELECT hour, level, epoch_us(min(batch_at)) - epoch_us(hour) AS delay FROM burst_alert_log WHERE status = 'raised' GROUP BY hour, level)
SELECT level, count(*) AS alerts, quantile_disc(delay, 0.5) / 60000000 AS median_minutes,
  quantile_disc(delay, 0.95) / 60000000 AS p95_minutes, max(delay) / 60000000 AS max_minutes
FROM f GROUP BY level
