WITH seen AS (
    SELECT *, 300000000 AS width
    FROM ${windowed_samples}
    WHERE metric IN ('http_request_latency_seconds_sum', 'http_request_latency_seconds_count')
)
SELECT coalesce(endpoint, '') AS endpoint, eval_ts, sum(rate) FILTER (metric LIKE '%sum')
    / nullif(sum(rate) FILTER (metric LIKE '%count'), 0) AS mean_latency_s
FROM ${rates}
GROUP BY ALL
