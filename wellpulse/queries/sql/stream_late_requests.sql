SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, instance,
    count(*) FILTER (delay <= 600) AS on_time, count(*) FILTER (delay > 600) AS late,
    max(delay) AS max_delay_s
FROM (SELECT DISTINCT *, (epoch_us(logged_at) - epoch_us(ts)) / 1e6 AS delay FROM request_log)
GROUP BY ALL
