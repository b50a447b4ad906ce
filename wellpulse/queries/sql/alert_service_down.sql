WITH matches AS (
    SELECT instance, eval_ts, value, instance AS alert, 60 AS hold_s
    FROM ${service_state_panel}
    WHERE value = 0
)
FROM ${held}
