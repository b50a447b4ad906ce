SELECT id_well, date, sum(prod) AS prod, run_id, issued_on, model_version, training_set
FROM ${run_points}
WHERE age = 1
GROUP BY ALL
