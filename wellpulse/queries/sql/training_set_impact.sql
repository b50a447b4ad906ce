SELECT origin.training_set, count(*) FILTER (reached = run.run_id) AS direct_runs,
    count(DISTINCT run.run_id) AS affected_runs, count(DISTINCT run.id_well) AS affected_wells,
    max(run.issued_on) AS latest_issue
FROM ${lineage}
JOIN forecast_runs run USING (run_id)
JOIN forecast_runs origin ON origin.run_id = reached
WHERE replace(origin.training_set, ' ', '') <> ''
GROUP BY ALL
