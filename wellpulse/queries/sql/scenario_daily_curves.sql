SELECT scenario_id, date, sum(prod) AS base_prod, sum(if(lost, 0, prod)) AS scenario_prod,
    sum(sum(if(lost, prod, 0))) OVER (PARTITION BY scenario_id ORDER BY date) AS cumulative_loss
FROM ${scenario_points}
GROUP BY scenario_id, date
