WITH tried AS (
    SELECT *, epoch_us(ts) // 15000000 AS n FROM ${distinct_scrapes}
), slots AS (
    SELECT job, instance, unnest(generate_series(min(n), max(n))) AS n
    FROM tried
    GROUP BY job, instance
)
SELECT job, instance, make_timestamp(n * 15000000) AS slot, count(scrape_id) AS attempts,
    coalesce(max(succeeded::INT), 0) AS up
FROM slots LEFT JOIN tried USING (job, instance, n)
GROUP BY ALL
