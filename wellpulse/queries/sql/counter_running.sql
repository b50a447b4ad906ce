SELECT request_id, instance, process_start, method, endpoint, status::TEXT AS status_code, ts,
    row_number() OVER (PARTITION BY instance, process_start, method, endpoint, status
                       ORDER BY ts, request_id) AS counter_value
FROM ${counted_requests}
