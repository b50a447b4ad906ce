WITH matches AS (
    SELECT job, instance, eval_ts, value, [job, instance] AS alert, 120 AS hold_s
    FROM ${latest_values}
    WHERE metric = 'up' AND unlabelled AND value = 0
)
FROM ${held}
