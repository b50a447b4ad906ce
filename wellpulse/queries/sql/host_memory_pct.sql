WITH gauges AS (SELECT * FROM ${latest_values} WHERE job = 'node-exporter' AND unlabelled)
SELECT instance, eval_ts, (total.value - free.value) / nullif(total.value, 0) * 100 AS memory_pct,
    CASE WHEN round(memory_pct, 9) >= 90 THEN 'red' WHEN round(memory_pct, 9) >= 75 THEN 'yellow'
         WHEN memory_pct IS NOT NULL THEN 'green' END AS color
FROM gauges total JOIN gauges free USING (instance, eval_ts)
WHERE total.metric = 'node_memory_MemTotal_bytes' AND free.metric = 'node_memory_MemAvailable_bytes'
