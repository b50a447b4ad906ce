SELECT request_id, status, id_well, data
FROM ${checked_calls}
LEFT JOIN (
    SELECT request_id, list({'date': date::TEXT, 'prod': prod} ORDER BY date) AS data
    FROM ${forecast_batch_job}
    GROUP BY request_id
) USING (request_id)
WHERE resource = 'forecast'
