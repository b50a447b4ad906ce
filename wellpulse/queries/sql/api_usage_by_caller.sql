SELECT *, calls / sum(calls) OVER (PARTITION BY day) AS day_share
FROM (
    SELECT day, caller_id, caller_name, count(*) AS calls,
        count(*) FILTER (path = '/api/v1/forecast') AS forecast_calls,
        count(*) FILTER (status >= 400) AS failed_calls
    FROM ${counted_requests} JOIN api_callers USING (caller_id)
    WHERE is_external AND path IN ('/api/v1/forecast', '/api/v1/wells')
    GROUP BY ALL
)
