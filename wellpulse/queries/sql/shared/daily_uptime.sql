-- The mean of each API instance's up samples in the 24 hours before each step.
WITH up AS (
    SELECT instance, t, value
    FROM ${finite_samples}
    WHERE metric = 'up' AND job = 'api' AND unlabelled
), steps AS (
    SELECT instance, NULL AS value,
        unnest(generate_series(min(t) // 30000000 * 30000000, max(t) + 86400000000, 30000000)) AS t
    FROM up
    GROUP BY instance
), means AS (
    SELECT *, avg(value) OVER (PARTITION BY instance ORDER BY t RANGE 86400000000 PRECEDING) AS mean
    FROM (FROM up UNION ALL BY NAME FROM steps)
)
SELECT instance, make_timestamp(t) AS eval_ts, mean AS value
FROM means
WHERE means.value IS NULL AND mean IS NOT NULL
    AND t <= (SELECT epoch_us(max(ts)) FROM metric_samples)
