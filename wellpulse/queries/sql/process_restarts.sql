SELECT job, instance, make_timestamp(t) AS ts, count(*) AS series_reset,
    make_timestamp(max(earlier_t)) AS last_seen
FROM (
    SELECT *, lag(value) OVER in_order AS earlier, lag(t) OVER in_order AS earlier_t
    FROM ${finite_samples}
    WHERE ends_with(metric, '_total')
    WINDOW in_order AS (PARTITION BY series ORDER BY t)
)
WHERE value < earlier
GROUP BY ALL
