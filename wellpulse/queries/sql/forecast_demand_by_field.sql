SELECT wells.id_well IS NOT NULL AS registered, asset, field, count(*) AS requests,
    count(DISTINCT c.id_well) AS well_count, count(DISTINCT caller_id) AS callers,
    sum(last_day - first_day + 1)::BIGINT AS days_asked,
    max(last_day - first_day + 1)::INT AS longest_days
FROM ${checked_calls} c LEFT JOIN wells ON wells.id_well = c.id_well
WHERE resource = 'forecast' AND status = 200
GROUP BY ALL
