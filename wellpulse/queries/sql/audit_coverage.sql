SELECT month, count(*) AS runs, count(*) FILTER (has_version AND has_set) AS traced,
    count(*) FILTER (NOT has_version) AS no_version,
    count(*) FILTER (NOT has_set) AS no_training_set, traced / nullif(runs, 0) AS coverage,
    100 * traced >= 85 * runs AS meets_target
FROM (
    SELECT date_trunc('month', issued_on)::DATE AS month,
        coalesce(replace(model_version, ' ', ''), '') <> '' AS has_version,
        coalesce(replace(training_set, ' ', ''), '') <> '' AS has_set
    FROM forecast_runs
)
GROUP BY ROLLUP (month)
