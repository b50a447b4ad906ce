SELECT job, instance, count(*) AS attempts, max(ts) AS last_scrape,
    if(arg_max(succeeded, n), 'up', 'down') AS health, max(ts) FILTER (succeeded) AS last_success,
    count(*) - max(if(succeeded, n, 0)) AS failures_in_row
FROM (
    SELECT *, row_number() OVER (PARTITION BY job, instance ORDER BY ts, scrape_id) AS n
    FROM ${distinct_scrapes}
)
GROUP BY ALL
