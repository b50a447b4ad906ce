WITH seen AS (
    SELECT *, 300000000 AS width
    FROM ${windowed_samples}
    WHERE metric IN ('http_requests_total', 'http_request_errors_total')
)
SELECT instance, coalesce(endpoint, '') AS endpoint, eval_ts,
    sum(if(metric = 'http_requests_total', 0, rate)) AS errors_per_s,
    bool_and(metric = 'http_requests_total') AS filled
FROM ${rates}
GROUP BY ALL
