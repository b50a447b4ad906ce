SELECT *, 100 * (samples - failed) / samples AS availability_pct,
    200 * failed / samples AS budget_used, 200 * failed <= samples AS meets_target
FROM (
    SELECT ts::DATE AS day, env, isodow(ts) <= 5 AND hour(ts) BETWEEN 8 AND 17 AS in_hours,
        count(*) AS samples, count(*) FILTER (value = 0) AS failed
    FROM (SELECT *, make_timestamp(t) AS ts FROM ${finite_samples}) s
    LEFT JOIN scrape_targets USING (instance)
    WHERE metric = 'up' AND s.job = 'api' AND unlabelled
    GROUP BY ALL
)
