SELECT DISTINCT * REPLACE (ts AT TIME ZONE 'UTC' AS ts)
FROM metric_samples
WHERE metric = 'http_requests_total' AND job = 'api' AND status_code LIKE '5__'
    AND endpoint IS DISTINCT FROM '/api/v1/_debug/error' AND coalesce(device, '') = ''
