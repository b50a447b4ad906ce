SELECT DISTINCT * EXCLUDE (ts), epoch_us(ts) AS t,
    [metric, job, instance, method, endpoint, status_code, le::TEXT, mode, cpu, device] AS series,
    coalesce(method, endpoint, status_code, le::TEXT, mode, cpu, device) IS NULL AS unlabelled
FROM metric_samples
WHERE isfinite(value)
