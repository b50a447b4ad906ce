SELECT * EXCLUDE (series, unlabelled, eval_t, sample_t), make_timestamp(sample_t) AS sample_ts
FROM ${latest_values}
