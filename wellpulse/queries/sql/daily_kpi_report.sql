WITH traffic AS (
    SELECT day, count(*) AS n, 100 * count(*) FILTER (status BETWEEN 500 AND 599) / n AS error_pct,
        list(latency ORDER BY latency) FILTER (path = '/api/v1/forecast') AS latencies
    FROM ${counted_requests}
    GROUP BY day
), uptime AS (
    SELECT make_timestamp(t)::DATE AS day, 100 * avg(value) AS uptime_pct
    FROM ${finite_samples}
    WHERE metric = 'up' AND job = 'api'
    GROUP BY ALL
)
SELECT day, coalesce(n, 0) AS requests, error_pct,
    latencies[(99 * len(latencies) + 99) // 100] AS forecast_p99_s, uptime_pct,
    if(round(forecast_p99_s, 9) > 5, ['latency'], []) || if(round(error_pct, 9) > 1, ['error_rate'],
        []) || if(round(uptime_pct, 9) < 99.5, ['uptime'], []) AS missed
FROM traffic FULL JOIN uptime USING (day)
