-- Each punctual request in the ten five-minute windows that hold it.
SELECT *, make_timestamp((t // 30000000 + unnest(generate_series(1, 10))) * 30000000) AS window_end
FROM ${counted_requests}
WHERE punctual
