SELECT alert_id, alertname, a.instance, count(request_id) AS requests,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (latency > 5) AS slow_requests, count(DISTINCT caller_id) AS callers
FROM (SELECT DISTINCT * FROM alert_feed WHERE instance IS NOT NULL) a
LEFT JOIN ${counted_requests} r ON r.instance = a.instance AND t >= epoch_us(starts_at)
    AND t < coalesce(epoch_us(ends_at), 9e18::BIGINT)
GROUP BY ALL
