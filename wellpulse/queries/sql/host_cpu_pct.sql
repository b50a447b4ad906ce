WITH seen AS (
    SELECT *, 300000000 AS width
    FROM ${windowed_samples}
    WHERE metric = 'node_cpu_seconds_total' AND job = 'node-exporter' AND mode = 'idle'
)
SELECT *, CASE WHEN round(cpu_pct, 9) >= 85 THEN 'red'
               WHEN round(cpu_pct, 9) >= 70 THEN 'yellow' ELSE 'green' END AS color
FROM (SELECT instance, eval_ts, 100 - 100 * avg(rate) AS cpu_pct FROM ${rates} GROUP BY ALL)
