WITH steps AS (
    SELECT unnest(generate_series((epoch_us(min(ts)) + 29999999) // 30000000 * 30000000,
        epoch_us(max(ts)), 30000000)) AS t
    FROM metric_samples
), up AS (
    SELECT *
    FROM ${latest_values}
    WHERE metric = 'up' AND job = 'api' AND unlabelled AND sample_t >= eval_t - 60000000
), matches AS (
    SELECT instance, make_timestamp(t) AS eval_ts, value, instance AS alert, 60 AS hold_s
    FROM steps LEFT JOIN up ON eval_t = t
    WHERE value IS NULL OR value < 0.5
)
FROM ${held}
