-- The finite samples of both feeds with their target's labels; of two at once, the scraped one.
WITH fed AS (
    SELECT * EXCLUDE (service, env, component), true AS scraped FROM ${scraped_series}
    UNION ALL BY NAME
    SELECT *, []::TEXT[] AS extra_labels, false AS scraped FROM metric_samples
)
SELECT metric, fed.job, instance, status_code, le, service, env, value, epoch_us(ts) AS t,
    list_filter(extra_labels, lambda pair: starts_with(pair, 'version='))[1][9:] AS version,
    [metric, fed.job, instance, method, endpoint, status_code, le::TEXT, mode, cpu, device]
        || extra_labels AS series
FROM fed LEFT JOIN scrape_targets USING (instance)
WHERE isfinite(value)
QUALIFY row_number() OVER (PARTITION BY series, t ORDER BY scraped DESC) = 1
