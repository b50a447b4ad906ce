WITH requests AS (
    SELECT *, format('endpoint="{}"', endpoint) AS e, format('method="{}"',
        replace(replace(replace(method, '\', '\\'), '"', '\"'), chr(10), '\n')) AS m
    FROM ${counted_requests}
    QUALIFY process_start = max(process_start) OVER (PARTITION BY instance)
)
SELECT instance,
    printf('http_requests_total{%s,%s,status_code="%d"} %d.0', e, m, status, count(*)) AS line
FROM requests GROUP BY instance, e, m, status
UNION ALL
SELECT instance,
    printf('http_request_errors_total{%s,%s,status_code="%d"} %d.0', e, m, status, count(*))
FROM requests WHERE status >= 400 GROUP BY instance, e, m, status
UNION ALL
SELECT instance, printf('http_request_latency_seconds_bucket{%s,le="%s",%s} %d.0', e, spelt, m,
    count(*) FILTER (latency <= le))
FROM requests, ${bucket_bounds} GROUP BY instance, e, m, spelt
UNION ALL
SELECT instance, printf('http_request_latency_seconds_count{%s,%s} %d.0', e, m, count(*))
FROM requests GROUP BY instance, e, m
UNION ALL
SELECT instance, printf('http_request_latency_seconds_sum{%s,%s} %.6f', e, m, sum(latency_us) / 1e6)
FROM requests GROUP BY instance, e, m
