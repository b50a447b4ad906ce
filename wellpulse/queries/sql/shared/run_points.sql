-- The usable points of every run; age is 1 for a well's current run.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_well ORDER BY issued_on DESC, run_id DESC) AS age
    FROM forecast_runs
)
SELECT *, CASE WHEN date - issued_on > 180 THEN 'long' WHEN date - issued_on > 30 THEN 'medium'
               WHEN date > issued_on THEN 'short' END AS horizon
FROM (SELECT * EXCLUDE (points), unnest(points, recursive := true) FROM ranked)
WHERE date IS NOT NULL AND isfinite(prod)
