WITH pairs AS (
    SELECT run_id, id_well, lag(run_id) OVER in_order AS previous_run_id,
        model_version IS DISTINCT FROM lag(model_version) OVER in_order AS version_changed,
        training_set IS DISTINCT FROM lag(training_set) OVER in_order AS training_changed
    FROM forecast_runs
    WINDOW in_order AS (PARTITION BY id_well ORDER BY issued_on, run_id)
    QUALIFY previous_run_id IS NOT NULL
), volumes AS (
    SELECT run_id, date, sum(prod) AS prod FROM ${run_points} GROUP BY ALL
)
SELECT pairs.*, count(a.prod)::INT AS shared_days, coalesce(sum(a.prod), 0) AS previous_total,
    coalesce(sum(b.prod) FILTER (a.prod IS NOT NULL), 0) AS new_total
FROM pairs
LEFT JOIN volumes b ON b.run_id = pairs.run_id
LEFT JOIN volumes a ON a.run_id = previous_run_id AND a.date = b.date
GROUP BY ALL
