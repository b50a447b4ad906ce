-- Each run with itself and with every run reached from it, going round a cycle once.
WITH RECURSIVE walks AS (
    SELECT run_id, run_id AS reached, parent_run_id AS onward, [run_id] AS trail FROM forecast_runs
    UNION ALL
    SELECT w.run_id, r.run_id, r.parent_run_id, list_append(trail, r.run_id)
    FROM walks w JOIN forecast_runs r ON r.run_id = onward AND NOT list_contains(trail, onward)
)
FROM walks
