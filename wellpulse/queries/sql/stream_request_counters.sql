SELECT date_trunc('minute', ts) AS window_start, method, endpoint, status::TEXT AS status_code,
    count(*) AS requests, count(*) FILTER (status >= 400) AS errors
FROM ${counted_requests}
WHERE punctual
GROUP BY ALL
