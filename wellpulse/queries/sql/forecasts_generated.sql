SELECT *, forecasts / 3600 AS per_second,
    sum(forecasts) OVER (PARTITION BY status ORDER BY hour_start)::BIGINT AS running_total
FROM (
    SELECT date_trunc('hour', ts) AS hour_start, if(status < 400, 'success', 'error') AS status,
        count(*) AS forecasts
    FROM ${counted_requests}
    WHERE path = '/api/v1/forecast'
    GROUP BY ALL
)
