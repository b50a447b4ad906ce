WITH ranks AS (
    SELECT day, endpoint, percentile, count(*) AS requests,
        list(latency ORDER BY latency)[(percentile * count(*) + 99) // 100] AS exact_s
    FROM ${counted_requests}, (VALUES (50), (95), (99)) AS wanted(percentile)
    GROUP BY day, endpoint, percentile
), buckets AS (
    SELECT *, lag(le, 1, 0) OVER bounds AS low, lag(n, 1, 0) OVER bounds AS below
    FROM (
        SELECT day, endpoint, le, count(*) FILTER (latency <= le) AS n
        FROM ${counted_requests}, ${bucket_bounds}
        GROUP BY ALL
    )
    WINDOW bounds AS (PARTITION BY day, endpoint ORDER BY le)
)
SELECT ranks.*, arg_min(if(le = 'inf', 10,
    low + (le - low) * (percentile * requests / 100 - below) / (n - below)), le) AS estimate_s
FROM ranks JOIN buckets USING (day, endpoint)
WHERE 100 * n >= percentile * requests
GROUP BY ALL
