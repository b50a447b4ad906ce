-- Latency quantiles per endpoint, and for the whole service where endpoint is null.
WITH seen AS (
    SELECT *, 300000000 AS width
    FROM ${windowed_samples}
    WHERE metric = 'http_request_latency_seconds_bucket'
), summed AS (
    SELECT label AS endpoint, eval_ts, le, sum(rate) AS rate
    FROM (SELECT *, unnest([coalesce(endpoint, ''), NULL]) AS label FROM ${rates})
    GROUP BY ALL
), rising AS (
    SELECT *, max(rate) OVER (PARTITION BY endpoint, eval_ts ORDER BY le) AS reached
    FROM summed
    WHERE NOT isnan(le)
), ladder AS (
    SELECT *, lag(le, 1, 0) OVER bounds AS low, lag(reached, 1, 0) OVER bounds AS below,
        max(if(le = 'inf', reached, NULL)) OVER (PARTITION BY endpoint, eval_ts) AS total
    FROM rising
    WINDOW bounds AS (PARTITION BY endpoint, eval_ts ORDER BY le)
), answers AS (
    SELECT endpoint, eval_ts, q, arg_min(
        if(le = 'inf', low, low + (le - low) * (q * total - below) / (reached - below)), le) AS x
    FROM ladder, (VALUES (0.5), (0.95), (0.99)) AS wanted(q)
    WHERE total > 0 AND reached >= q * total * (1 - 1e-9)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT endpoint, eval_ts FROM summed
)
SELECT endpoint, eval_ts, max(x) FILTER (q = 0.5) AS p50, max(x) FILTER (q = 0.95) AS p95,
    max(x) FILTER (q = 0.99) AS p99
FROM answers
GROUP BY ALL
