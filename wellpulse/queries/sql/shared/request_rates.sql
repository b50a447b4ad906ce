WITH seen AS (
    SELECT *, 300000000 AS width FROM ${windowed_samples} WHERE metric = 'http_requests_total'
)
SELECT *, status_code LIKE '5__' AS is_server_error FROM ${rates}
