WITH totals AS (
    SELECT scrape_id, endpoint, instance, ts, coalesce(list_sum(list_transform(
        string_split(body, chr(10)), lambda line: CASE
            WHEN starts_with(line, 'http_requests_total{')
                AND contains(line, 'endpoint="' || endpoint || '"')
                AND regexp_full_match(line, '.* [+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?')
            THEN string_split(line, ' ')[-1]::DOUBLE END)), 0) AS total
    FROM ${distinct_scrapes}, (VALUES ('/api/v1/forecast'), ('/api/v1/wells')) AS routes(endpoint)
    WHERE job = 'api' AND succeeded
)
SELECT *, total - lag(total) OVER (PARTITION BY instance, endpoint ORDER BY ts, scrape_id) AS delta
FROM totals
