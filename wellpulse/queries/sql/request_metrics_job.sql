WITH requests AS (
    SELECT instance, process_start, method, endpoint, status, latency FROM ${counted_requests}
)
SELECT * EXCLUDE (status, latency), 'http_requests_total' AS metric, status::TEXT AS status_code,
    count(*)::DOUBLE AS value
FROM requests GROUP BY ALL
UNION ALL BY NAME
SELECT * EXCLUDE (status, latency), 'http_request_errors_total' AS metric,
    status::TEXT AS status_code, count(*) AS value
FROM requests WHERE status >= 400 GROUP BY ALL
UNION ALL BY NAME
SELECT * EXCLUDE (status, latency, spelt), 'http_request_latency_seconds_bucket' AS metric,
    count(*) FILTER (latency <= le) AS value
FROM requests, ${bucket_bounds} GROUP BY ALL
UNION ALL BY NAME
SELECT * EXCLUDE (status, latency), 'http_request_latency_seconds_count' AS metric,
    count(*) AS value
FROM requests GROUP BY ALL
UNION ALL BY NAME
SELECT * EXCLUDE (status, latency), 'http_request_latency_seconds_sum' AS metric,
    sum(latency) AS value
FROM requests GROUP BY ALL
