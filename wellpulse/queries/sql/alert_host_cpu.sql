WITH matches AS (
    SELECT instance, eval_ts, cpu_pct AS value, instance AS alert, 300 AS hold_s
    FROM ${host_cpu_pct}
    WHERE round(cpu_pct, 9) > 80
)
FROM ${held}
