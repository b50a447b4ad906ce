SELECT window_start, method, endpoint, list(n ORDER BY le) AS bucket_counts, max(n) AS requests,
    max(total) AS latency_sum_s
FROM (
    SELECT make_timestamp(t // 300000000 * 300000000) AS window_start, method, endpoint, le,
        count(*) FILTER (latency <= le) AS n, sum(latency) AS total
    FROM ${counted_requests}, ${bucket_bounds}
    WHERE punctual
    GROUP BY ALL
)
GROUP BY ALL
