SELECT * EXCLUDE (t, value), make_timestamp(eval_t) AS eval_ts, max(t) AS sample_t,
    arg_max(value, t) AS value
FROM ${windowed_samples}
GROUP BY ALL
