WITH requests AS (
    SELECT instance, process_start, method, endpoint, status::TEXT AS status_code,
        (t + 14999999) // 15000000 AS n,
        max((t + 14999999) // 15000000) OVER (PARTITION BY instance, process_start) AS last_n
    FROM ${counted_requests}
), lives AS (
    SELECT * EXCLUDE (n), min(n) AS first_n FROM requests GROUP BY ALL
), ticks_and_requests AS (
    SELECT * EXCLUDE (first_n), unnest(generate_series(first_n, last_n)) AS n, 0 AS one FROM lives
    UNION ALL BY NAME
    SELECT *, 1 AS one FROM requests
)
SELECT * EXCLUDE (n, last_n, one), make_timestamp(n * 15000000) AS tick,
    sum(one) OVER (PARTITION BY instance, process_start, method, endpoint, status_code
                   ORDER BY n)::BIGINT AS value
FROM ticks_and_requests
QUALIFY one = 0
