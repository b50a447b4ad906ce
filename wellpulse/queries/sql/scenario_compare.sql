SELECT scenario_id, count(DISTINCT id_well) AS well_count, sum(prod) AS base_total,
    sum(if(too_early, prod, 0)) AS lost_turn_on,
    sum(if(lost AND NOT too_early, prod, 0)) AS lost_downtime,
    sum(if(lost, 0, prod)) AS scenario_total
FROM ${scenario_points}
GROUP BY ALL
