SELECT rule_id, job, instance, active_since, min(eval_ts) FILTER (state = 'firing') AS firing_since,
    max(eval_ts) AS last_active, count(*) AS evaluations,
    arg_max_null(value, eval_ts) AS last_value, severity, component, kpi
FROM ${rule_states}
JOIN (VALUES
    ('alert_service_down', 'critical', 'api', NULL),
    ('alert_service_down_nodata', 'critical', 'api', NULL),
    ('alert_error_rate', 'critical', 'api', 'error_rate'),
    ('alert_low_uptime', 'warning', 'api', NULL),
    ('alert_forecast_latency', 'warning', 'api', 'latency'),
    ('alert_host_cpu', 'warning', 'host', NULL),
    ('alert_host_memory', 'warning', 'host', NULL),
    ('alert_scrape_failed', 'warning', 'prometheus', NULL)
) AS rules(rule_id, severity, component, kpi) USING (rule_id)
GROUP BY ALL
