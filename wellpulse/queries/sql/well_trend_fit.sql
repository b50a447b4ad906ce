SELECT id_well, last_date, count(*)::INT AS day_count,
    regr_intercept(prod, prod_date - last_date) AS level,
    regr_slope(prod, prod_date - last_date) AS slope,
    greatest(0, level + 30 * slope) AS prod_in_30_days
FROM (SELECT *, max(prod_date) OVER (PARTITION BY id_well) AS last_date FROM ${actuals})
WHERE last_date - prod_date < 90
GROUP BY id_well, last_date
HAVING count(*) >= 2
