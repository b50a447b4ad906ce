WITH seen AS (
    SELECT *, 300000000 AS width
    FROM ${windowed_samples}
    WHERE regexp_matches(metric, '_(total|bucket|count|sum)\z')
)
SELECT metric, job, instance, method, endpoint, status_code, le, mode, cpu, device, eval_ts,
    n::INT AS samples, rate
FROM ${rates}
