WITH gauges AS (
    SELECT * FROM ${finite_samples} WHERE job = 'node-exporter' AND unlabelled
), readings AS (
    SELECT host, t AS read_t, max(round((total.value - free.value) / total.value * 100, 9)) AS used
    FROM gauges total JOIN gauges free USING (instance, t) JOIN scrape_targets USING (instance)
    WHERE total.metric = 'node_memory_MemTotal_bytes' AND total.value > 0
        AND free.metric = 'node_memory_MemAvailable_bytes'
    GROUP BY ALL
)
SELECT day,
    CASE WHEN read_t IS NULL OR t - read_t > 300000000 THEN 'unknown' WHEN used >= 90 THEN 'red'
         WHEN used >= 75 THEN 'yellow' ELSE 'green' END AS band,
    count(*) AS requests, avg(latency) AS mean_latency_s,
    count(*) FILTER (latency > 5) AS slow_requests
FROM ${counted_requests}
LEFT JOIN scrape_targets USING (instance)
ASOF LEFT JOIN readings ON readings.host = scrape_targets.host AND t >= read_t
GROUP BY ALL
