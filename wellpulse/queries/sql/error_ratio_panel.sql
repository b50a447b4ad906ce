SELECT *, 100 * error_ratio AS error_pct,
    CASE WHEN round(error_pct, 9) >= 1 THEN 'red'
         WHEN round(error_pct, 9) >= 0.5 THEN 'yellow' ELSE 'green' END AS pct_color,
    CASE WHEN round(error_ratio, 9) >= 0.05 THEN 'red'
         WHEN round(error_ratio, 9) >= 0.01 THEN 'orange' ELSE 'green' END AS ratio_color
FROM (
    SELECT eval_ts, sum(if(is_server_error, rate, 0)) / greatest(1, sum(rate)) AS error_ratio
    FROM ${request_rates}
    GROUP BY ALL
)
