WITH assigned AS (
    SELECT request_id, caller_id, asked.id_well, status, first_day, last_day, run_id,
        model_version, training_set
    FROM ${checked_calls} AS asked
    LEFT JOIN forecast_runs run ON status = 200 AND run.id_well = asked.id_well
        AND issued_on <= (ts AT TIME ZONE 'UTC')::DATE
    WHERE resource = 'forecast'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY issued_on DESC, run_id DESC) = 1
), days AS (
    SELECT run_id, date, sum(prod) AS prod FROM ${run_points} GROUP BY ALL
), served AS (
    SELECT request_id, list({date: strftime(date, '%Y-%m-%d'), prod: prod} ORDER BY date) AS found
    FROM assigned JOIN days USING (run_id)
    WHERE date BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT request_id, caller_id, id_well, status, run_id, model_version, training_set,
    if(status = 200, coalesce(found, []), NULL) AS data,
    (last_day - first_day + 1 - len(data))::INT AS missing_days
FROM assigned LEFT JOIN served USING (request_id)
