SELECT endpoint, eval_ts, p50, p95 FROM ${bucket_quantiles} WHERE endpoint IS NOT NULL
