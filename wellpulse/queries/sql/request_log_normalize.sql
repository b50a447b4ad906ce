SELECT request_id, ts, instance, method, endpoint, status::TEXT AS status_code,
    status >= 400 AS is_error, latency AS latency_s, caller_id
FROM ${counted_requests}
