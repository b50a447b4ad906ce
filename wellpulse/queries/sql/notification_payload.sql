WITH ticks AS (
    SELECT unnest(generate_series(epoch_us(min(starts_at)) // 300000000 * 300000000,
        epoch_us(max(starts_at)), 300000000)) AS t
    FROM alert_feed
)
SELECT route, alertname AS title, component, make_timestamp(t) AS tick, receiver,
    count(*) AS alerts,
    string_agg(coalesce(description, '') || chr(10), '' ORDER BY alert_id) AS body
FROM (SELECT DISTINCT * FROM alert_feed)
JOIN ${alert_routing} USING (alert_id)
JOIN ticks ON t >= epoch_us(starts_at)
WHERE ends_at IS NULL OR t < epoch_us(ends_at)
GROUP BY ALL
