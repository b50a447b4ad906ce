WITH samples AS MATERIALIZED (FROM ${labelled_samples}), watched AS (
    SELECT *, CASE WHEN metric = 'node_disk_io_time_seconds_total' THEN 'disk_busy'
                   WHEN metric = 'build_info' AND version IN ('1.0', '1.1') THEN 'old_build'
                   WHEN metric = 'up' AND job = 'api' AND env = 'live' THEN 'live_down'
              END AS rule_id
    FROM samples
), seen AS (
    SELECT rule_id, series, t, value, 300000000 AS width,
        list_filter(CASE rule_id WHEN 'old_build' THEN ['version=' || version] WHEN 'disk_busy'
                THEN ['env=' || nullif(env, ''), 'instance=' || nullif(instance, '')] ELSE [] END,
            lambda pair: pair IS NOT NULL) AS labels,
        unnest(generate_series((t + 29999999) // 30000000 * 30000000, t + 300000000, 30000000))
            AS eval_t
    FROM watched
    WHERE rule_id IS NOT NULL
), latest AS (
    SELECT rule_id, labels, eval_t, series, arg_max(value, t) AS value FROM seen GROUP BY ALL
), grid AS (
    SELECT unnest(generate_series((min(t) + 29999999) // 30000000 * 30000000, max(t) + 900000000,
        30000000)) AS eval_t, 'live_down' AS rule_id
    FROM samples
), found AS (
    SELECT rule_id, labels, eval_t, max(rate) AS value, 300 AS hold_s
    FROM ${rates} WHERE rule_id = 'disk_busy' GROUP BY ALL HAVING round(max(rate), 9) > 0.08
    UNION ALL
    SELECT rule_id, labels, eval_t, sum(value), 120
    FROM latest WHERE rule_id = 'old_build' GROUP BY ALL HAVING round(sum(value), 9) > 0
    UNION ALL
    SELECT rule_id, [], eval_t, max(value), 60
    FROM grid LEFT JOIN latest USING (rule_id, eval_t)
    GROUP BY rule_id, eval_t HAVING coalesce(round(max(value), 9) < 0.5, true)
), matches AS (
    SELECT *, make_timestamp(eval_t) AS eval_ts, [rule_id] || labels AS alert FROM found
)
SELECT rule_id, labels, active_since, min(eval_ts) FILTER (state = 'firing') AS firing_since,
    max(eval_ts) AS last_active, arg_max_null(value, eval_ts) AS last_value,
    if(rule_id = 'live_down' OR list_contains(labels, 'env=live'), 'email-ops', 'webhook-demo')
        AS receiver
FROM ${held}
GROUP BY ALL
