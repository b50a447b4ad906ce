SELECT date_trunc('month', edited_at AT TIME ZONE 'UTC')::DATE AS month,
    count(DISTINCT engineer_id) AS engineers, count(DISTINCT scenario_id) AS scenarios,
    count(DISTINCT scenario_id) FILTER (edited_at = begun) AS new_scenarios,
    count(DISTINCT [engineer_id, scenario_id]) / count(DISTINCT engineer_id) AS mean_per_engineer
FROM (SELECT *, min(edited_at) OVER (PARTITION BY scenario_id) AS begun FROM scenario_edits)
GROUP BY ALL
