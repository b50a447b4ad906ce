SELECT endpoint, window_end, count(*) AS requests, count(*) / 300 AS rps,
    count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS error_ratio
FROM ${sliding_requests}
GROUP BY ALL
