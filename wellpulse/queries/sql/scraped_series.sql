WITH placed AS (
    SELECT *, list_transform(
        ['method=', 'endpoint=', 'status_code=', 'le=', 'mode=', 'cpu=', 'device='],
        lambda key: list_filter(labels, lambda pair: starts_with(pair, key))[1]
    ) AS pairs, list_transform(pairs, lambda pair: pair[strpos(pair, '=') + 1:]) AS found,
        try_cast(ltrim(found[4], '+') AS DOUBLE) AS le
    FROM ${scrape_ingest_job}
)
SELECT metric, job, instance, found[1] AS method, found[2] AS endpoint, found[3] AS status_code,
    le, found[5] AS mode, found[6] AS cpu, found[7] AS device,
    list_sort(list_distinct(list_filter(labels,
        lambda pair: NOT list_contains(pairs, pair) OR (pair = pairs[4] AND le IS NULL))))
        AS extra_labels,
    service, env, component, ts, max(value) AS value
FROM placed
GROUP BY ALL
