SELECT endpoint, date_trunc('hour', eval_ts) AS hour_start, count(*)::INT AS points,
    avg(rps) AS mean_value, max(rps) AS max_value, sum(rps) AS sum_value,
    arg_max(rps, eval_ts) AS last_not_null,
    max(rps) FILTER (minute(eval_ts) = 59 AND second(eval_ts) = 30) AS last_value
FROM ${rps_by_endpoint}
GROUP BY ALL
