SELECT model_version, horizon, count(*) AS scored, avg(100 * abs(p.prod - a.prod) / a.prod) AS mape,
    avg(100 * abs(base.prod - a.prod) / a.prod) AS baseline_mape,
    1 - mape / nullif(baseline_mape, 0) AS skill
FROM ${run_points} p
JOIN ${actuals} a ON a.id_well = p.id_well AND a.prod_date = p.date AND a.prod > 0
ASOF JOIN ${actuals} base ON base.id_well = p.id_well AND p.issued_on >= base.prod_date
WHERE horizon IS NOT NULL
GROUP BY model_version, horizon
