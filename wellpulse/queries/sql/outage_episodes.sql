WITH neighbours AS (
    SELECT *, lag(value) OVER in_order = 0 AND t - lag(t) OVER in_order <= 300000000 AS goes_on,
        lead(t) OVER in_order AS next_t
    FROM ${finite_samples}
    WHERE metric = 'up' AND unlabelled
    WINDOW in_order AS (PARTITION BY series ORDER BY t)
), failures AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY series ORDER BY t) AS outage
    FROM neighbours
    WHERE value = 0
)
SELECT job, instance, make_timestamp(min(t)) AS down_since, make_timestamp(max(t)) AS last_down,
    count(*) AS failed_scrapes,
    make_timestamp(arg_max_null(if(next_t - t <= 300000000, next_t, NULL), t)) AS recovered_at,
    (epoch_us(recovered_at) - min(t)) / 1e6 AS duration_s
FROM failures
GROUP BY job, instance, outage
