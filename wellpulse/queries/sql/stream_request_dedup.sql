SELECT DISTINCT request_id, instance, ts AT TIME ZONE 'UTC' AS ts, scope_type, method, url,
    status_code, logged_at AT TIME ZONE 'UTC' AS logged_at
FROM request_log
