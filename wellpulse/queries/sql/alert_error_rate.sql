WITH matches AS (
    SELECT eval_ts, sum(rate) FILTER (is_server_error) / nullif(sum(rate), 0) AS value,
        '' AS alert, 120 AS hold_s
    FROM ${request_rates}
    GROUP BY eval_ts
    HAVING round(value, 9) > 0.01
)
FROM ${held}
