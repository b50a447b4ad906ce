SELECT method, endpoint, count(*) AS requests, count(DISTINCT url) AS distinct_urls,
    count(DISTINCT path) AS distinct_paths, first(path ORDER BY hits DESC, path) AS top_path,
    max(hits) AS top_path_requests
FROM (SELECT *, count(*) OVER (PARTITION BY method, path) AS hits FROM ${counted_requests})
GROUP BY ALL
