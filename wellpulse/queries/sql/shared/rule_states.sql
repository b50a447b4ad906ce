SELECT 'alert_service_down' AS rule_id, * FROM ${alert_service_down}
UNION ALL BY NAME SELECT 'alert_service_down_nodata' AS rule_id, * FROM ${alert_service_down_nodata}
UNION ALL BY NAME SELECT 'alert_low_uptime' AS rule_id, * FROM ${alert_low_uptime}
UNION ALL BY NAME SELECT 'alert_forecast_latency' AS rule_id, * FROM ${alert_forecast_latency}
UNION ALL BY NAME SELECT 'alert_error_rate' AS rule_id, * FROM ${alert_error_rate}
UNION ALL BY NAME SELECT 'alert_host_cpu' AS rule_id, * FROM ${alert_host_cpu}
UNION ALL BY NAME SELECT 'alert_host_memory' AS rule_id, * FROM ${alert_host_memory}
UNION ALL BY NAME SELECT 'alert_scrape_failed' AS rule_id, * FROM ${alert_scrape_failed}
