SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, resource, reason, status, count(*) AS requests,
    count(DISTINCT caller_id) AS callers
FROM ${checked_calls}
GROUP BY ALL
