SELECT date_trunc('hour', make_timestamp(t)) AS hour_start, instance,
    coalesce(endpoint, '') AS endpoint, sum(if(step < 0, value, step)) AS increase,
    count(*) FILTER (step < 0) AS resets
FROM (
    SELECT *, value - lag(value) OVER (PARTITION BY series ORDER BY t) AS step
    FROM ${finite_samples}
    WHERE metric = 'http_requests_total'
)
WHERE step IS NOT NULL
GROUP BY ALL
