WITH runs AS (
    SELECT job, instance, active_since, min(eval_ts) FILTER (state = 'firing') AS fired,
        max(eval_ts) + INTERVAL 30 SECONDS AS ended
    FROM ${alert_scrape_failed}
    GROUP BY ALL
), changes AS (
    SELECT job, instance, unnest([active_since, fired, ended]) AS eval_ts,
        unnest(['pending', 'firing', if(fired IS NULL, 'cancelled', 'resolved')]) AS state,
        active_since
    FROM runs
)
FROM changes WHERE eval_ts <= (SELECT max(ts) AT TIME ZONE 'UTC' FROM metric_samples)
