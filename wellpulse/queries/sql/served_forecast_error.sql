SELECT a.id_well, count(DISTINCT request_id) AS requests, count(*) AS scored,
    avg(100 * abs(f.prod - a.prod) / a.prod) AS mape, avg(f.prod - a.prod) AS bias
FROM ${forecast_batch_job} f
JOIN ${actuals} a ON a.id_well = f.id_well AND a.prod_date = f.date AND a.prod > 0
GROUP BY ALL
