WITH alerts AS (
    SELECT DISTINCT alert_id, alertname, instance, epoch_us(starts_at) AS t,
        epoch_us(coalesce(ends_at, max(starts_at) OVER ())) AS end_t
    FROM alert_feed
    QUALIFY t < end_t
), judged AS (
    SELECT *,
        EXISTS (FROM alerts b WHERE b.alertname = a.alertname AND a.t - b.end_t BETWEEN 0 AND 6e8
                AND b.instance IS NOT DISTINCT FROM a.instance) AS flapped,
        (SELECT count(*) FROM alerts b
         WHERE b.alertname = a.alertname AND b.t <= a.t AND a.t < b.end_t) AS active,
        max(end_t) OVER (PARTITION BY alertname ORDER BY t, alert_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_t
    FROM alerts a
)
SELECT alertname, count(*) AS alerts, count(*) FILTER (flapped) AS flaps,
    sum(greatest(end_t - greatest(t, covered_t), 0)) / 1e6 AS active_s, max(active) AS peak_active
FROM judged
GROUP BY ALL
