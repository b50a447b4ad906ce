SELECT coalesce(endpoint, '') AS endpoint, eval_ts, sum(rate) AS rps
FROM ${request_rates}
GROUP BY ALL
