WITH matches AS (
    SELECT instance, eval_ts, memory_pct AS value, instance AS alert, 300 AS hold_s
    FROM ${host_memory_pct}
    WHERE round(memory_pct, 9) > 85
)
FROM ${held}
