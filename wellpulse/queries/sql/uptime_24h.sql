SELECT instance, eval_ts, 100 * value AS uptime_pct,
    CASE WHEN round(uptime_pct, 9) >= 99.95 THEN 'green'
         WHEN round(uptime_pct, 9) >= 99.5 THEN 'yellow' ELSE 'red' END AS color
FROM ${daily_uptime}
