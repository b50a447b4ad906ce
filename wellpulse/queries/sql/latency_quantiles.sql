SELECT eval_ts, p50, p95, p99,
    CASE WHEN round(p99, 9) >= 5 THEN 'red' WHEN round(p99, 9) >= 3 THEN 'yellow'
         WHEN p99 IS NOT NULL THEN 'green' END AS color
FROM ${bucket_quantiles}
WHERE endpoint IS NULL
