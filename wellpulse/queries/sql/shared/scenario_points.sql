SELECT scenario_id, id_well, date, prod, coalesce(date < turn_on_date, false) AS too_early,
    too_early OR coalesce(date BETWEEN down_from AND down_to, false) AS lost
FROM ${scenario_state_merge} JOIN ${run_points} USING (id_well)
WHERE age = 1
