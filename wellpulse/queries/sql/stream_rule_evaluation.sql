SELECT rule_id, job, instance, active_since, min(eval_ts) AS firing_since,
    arg_min_null(value, eval_ts) AS value
FROM ${rule_states}
WHERE state = 'firing' AND eval_ts <= (SELECT max(ts) AT TIME ZONE 'UTC' FROM metric_samples)
GROUP BY ALL
