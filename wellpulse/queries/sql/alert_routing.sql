SELECT DISTINCT alert_id,
    CASE WHEN severity = 'critical' THEN 1 WHEN component = 'host' THEN 2
         WHEN component = 'prometheus' THEN 3 ELSE 4 END AS route,
    if(route = 1, 'email-ops', 'webhook-demo') AS receiver, [0, 30, 60, 10][route] AS group_wait_s,
    300 AS group_interval_s, [3600, 7200, 7200, 14400][route] AS repeat_interval_s
FROM alert_feed
