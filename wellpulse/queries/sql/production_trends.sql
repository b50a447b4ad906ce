WITH calendar AS (
    SELECT asset, min(prod_date) + unnest(generate_series(0, max(prod_date) - min(prod_date)))::INT
        AS date
    FROM ${actuals}
    GROUP BY asset
), days AS (
    SELECT c.asset, date, coalesce(sum(prod), 0) AS prod_total, count(prod) AS well_count
    FROM calendar c
    LEFT JOIN ${actuals} a ON a.asset IS NOT DISTINCT FROM c.asset AND prod_date = date
    GROUP BY ALL
)
SELECT *, avg(prod_total) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING) AS mean_30d,
    sum(prod_total) OVER by_day AS cumulative,
    max(prod_total) OVER (by_day RANGE BETWEEN INTERVAL 365 DAYS PRECEDING
                                           AND INTERVAL 365 DAYS PRECEDING) AS year_ago
FROM days
WINDOW by_day AS (PARTITION BY asset ORDER BY date)
