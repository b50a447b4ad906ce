WITH matches AS (
    SELECT window_end AS eval_ts, count(*) AS requests,
        count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, '' AS alert, 120 AS hold_s
    FROM ${sliding_requests}
    GROUP BY window_end
    HAVING 100 * server_errors > requests
)
FROM ${held}
