SELECT id_well, horizon, run_id, count(*) AS point_count, min(date) AS first_date,
    max(date) AS last_date, sum(prod) AS prod_total, avg(prod) AS prod_mean
FROM ${run_points}
WHERE age = 1 AND horizon IS NOT NULL
GROUP BY ALL
