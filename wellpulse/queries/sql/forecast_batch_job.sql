SELECT request_id, id_well, first_day + n::INT AS date, 100 + 2.5::DOUBLE * n AS prod
FROM (
    SELECT request_id, id_well, first_day, unnest(generate_series(0, last_day - first_day)) AS n
    FROM ${checked_calls}
    WHERE resource = 'forecast' AND status = 200
)
