WITH matches AS (
    SELECT eval_ts, p99 AS value, '' AS alert, 120 AS hold_s
    FROM ${bucket_quantiles}
    WHERE endpoint = '/api/v1/forecast' AND round(p99, 6) > 5
)
FROM ${held}
