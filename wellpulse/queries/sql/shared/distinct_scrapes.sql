SELECT DISTINCT * REPLACE (ts AT TIME ZONE 'UTC' AS ts),
    coalesce(http_status = 200 AND body IS NOT NULL, false) AS succeeded
FROM scrapes
