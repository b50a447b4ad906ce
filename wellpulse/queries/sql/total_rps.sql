WITH seen AS (
    SELECT *, 60000000 AS width FROM ${windowed_samples} WHERE metric = 'http_requests_total'
)
SELECT eval_ts, sum(rate) AS rps FROM ${rates} GROUP BY ALL
