SELECT request_id, status, count(prod) AS day_count, coalesce(sum(prod), 0) AS prod_total
FROM ${checked_calls} LEFT JOIN ${forecast_batch_job} USING (request_id)
WHERE resource = 'forecast'
GROUP BY ALL
