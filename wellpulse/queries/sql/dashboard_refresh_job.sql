WITH errors AS ${error_ratio_panel}, latency AS ${latency_quantiles},
by_endpoint AS ${latency_quantiles_by_endpoint},
lines(panel, legend, eval_ts, value, color) AS (
    SELECT 'state', instance, eval_ts, value, color FROM ${service_state_panel}
    UNION ALL SELECT 'uptime', instance, eval_ts, uptime_pct, color FROM ${uptime_24h}
    UNION ALL SELECT 'error_pct', '', eval_ts, error_pct, pct_color FROM errors
    UNION ALL SELECT 'error_ratio', '', eval_ts, error_ratio, ratio_color FROM errors
    UNION ALL SELECT 'p99', '', eval_ts, p99, color FROM latency
    UNION ALL SELECT 'latency', unnest(['p50', 'p95', 'p99']), eval_ts, unnest([p50, p95, p99]),
        NULL FROM latency
    UNION ALL SELECT 'endpoint_latency', unnest(['p50 ', 'p95 ']) || endpoint, eval_ts,
        unnest([p50, p95]), NULL FROM by_endpoint
    UNION ALL SELECT 'total_rps', '', eval_ts, rps, NULL FROM ${total_rps}
    UNION ALL SELECT 'endpoint_rps', endpoint, eval_ts, rps, NULL FROM ${rps_by_endpoint}
    UNION ALL SELECT 'cpu', instance, eval_ts, cpu_pct, color FROM ${host_cpu_pct}
    UNION ALL SELECT 'memory', instance, eval_ts, memory_pct, color FROM ${host_memory_pct}
)
SELECT panel, legend, count(*) AS points, arg_max(value, eval_ts) AS last_value,
    avg(value) AS mean_value, max(value) AS max_value, sum(value) AS sum_value,
    arg_max(color, eval_ts) AS color
FROM lines
WHERE value IS NOT NULL
    AND (SELECT epoch_us(max(ts)) FROM metric_samples) - epoch_us(eval_ts) BETWEEN 0 AND 3600000000
GROUP BY ALL
