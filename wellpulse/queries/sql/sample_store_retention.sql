SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, job, metric, count(*) AS samples,
    count(DISTINCT [instance, method, endpoint, status_code, le::TEXT, mode, cpu, device])
        AS series,
    min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts
FROM (SELECT DISTINCT * FROM metric_samples)
WHERE epoch_us(ts) >= (SELECT epoch_us(max(ts)) - 1296000000000 FROM metric_samples)
GROUP BY ALL
