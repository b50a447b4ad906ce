WITH series AS (
    SELECT *, count(*) OVER (PARTITION BY metric) AS series
    FROM (SELECT DISTINCT * EXCLUDE (ts, value) REPLACE (le::TEXT AS le) FROM metric_samples)
)
SELECT metric, label, count(DISTINCT text) AS label_values, series,
    count(DISTINCT text) >= 100 AS over_limit
FROM (UNPIVOT series ON COLUMNS(* EXCLUDE (metric, series)) INTO NAME label VALUE text)
GROUP BY ALL
