-- Each HTTP request once, apart from the scraper's own.
SELECT DISTINCT request_id, instance, process_start AT TIME ZONE 'UTC' AS process_start, method,
    url, caller_id, ts AT TIME ZONE 'UTC' AS ts, (ts AT TIME ZONE 'UTC')::DATE AS day,
    epoch_us(ts) AS t, split_part(url, '?', 1) AS path,
    CASE WHEN path IN ('/api/v1/forecast', '/api/v1/wells', '/api/v1/_debug/error') THEN path
         ELSE '<unmatched>' END AS endpoint,
    coalesce(status_code, 500) AS status,
    epoch_us(ts) - epoch_us(started_at) AS latency_us, latency_us / 1e6 AS latency,
    epoch_us(logged_at) - epoch_us(ts) <= 600000000 AS punctual
FROM request_log
WHERE scope_type = 'http' AND split_part(url, '?', 1) <> '/metrics'
