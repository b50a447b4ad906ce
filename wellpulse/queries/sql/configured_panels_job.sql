WITH samples AS MATERIALIZED (FROM ${labelled_samples}), charted AS (
    SELECT *, CASE WHEN metric = 'build_info' THEN 'builds' WHEN metric = 'up' THEN 'availability'
                   WHEN metric = 'http_request_latency_seconds_bucket' THEN 'latency'
                   WHEN metric = 'http_request_errors_total'
                       AND regexp_full_match(status_code, '(?s)4..') THEN 'rejections' END AS panel,
        CASE panel WHEN 'rejections' THEN 600000000 WHEN 'availability' THEN 3600000000
                   ELSE 300000000 END AS width
    FROM samples
), seen AS (
    SELECT panel, series, le, t, value, width,
        list_filter(CASE panel WHEN 'builds' THEN ['version=' || nullif(version, '')]
                WHEN 'availability' THEN ['service=' || nullif(service, '')]
                WHEN 'latency' THEN ['env=' || nullif(env, '')]
                ELSE ['env=' || nullif(env, ''), 'status_code=' || status_code] END,
            lambda pair: pair IS NOT NULL) AS labels,
        CASE panel WHEN 'builds' THEN concat('v', version) WHEN 'availability' THEN concat(service)
            WHEN 'latency' THEN concat('p95 ', env) ELSE concat(env, ' ', status_code) END AS legend,
        unnest(generate_series((t + 29999999) // 30000000 * 30000000,
            least(t + width, (SELECT max(t) FROM samples)), 30000000)) AS eval_t
    FROM charted
    WHERE panel IS NOT NULL
), rated AS (FROM ${rates}), per_series AS (
    SELECT panel, labels, legend, eval_t, series, arg_max(value, t) AS latest, avg(value) AS mean
    FROM seen
    GROUP BY ALL
), rising AS (
    SELECT labels, legend, eval_t, le,
        max(sum(rate)) OVER (PARTITION BY labels, eval_t ORDER BY le) AS reached
    FROM rated
    WHERE panel = 'latency' AND NOT isnan(le)
    GROUP BY labels, legend, eval_t, le
), ladder AS (
    SELECT *, lag(le, 1, 0) OVER bounds AS low, lag(reached, 1, 0) OVER bounds AS below,
        0.95 * max(if(le = 'inf', reached, NULL)) OVER (PARTITION BY labels, eval_t) AS rank
    FROM rising
    WINDOW bounds AS (PARTITION BY labels, eval_t ORDER BY le)
), points AS (
    SELECT panel, labels, legend, eval_t, sum(rate) AS value
    FROM rated WHERE panel = 'rejections' GROUP BY ALL
    UNION ALL
    SELECT panel, labels, legend, eval_t, sum(latest)
    FROM per_series WHERE panel = 'builds' GROUP BY ALL
    UNION ALL
    SELECT panel, labels, legend, eval_t, avg(mean)
    FROM per_series WHERE panel = 'availability' GROUP BY ALL
    UNION ALL
    SELECT 'latency', labels, legend, eval_t,
        arg_min(if(le = 'inf', low, low + (le - low) * (rank - below) / (reached - below)), le)
    FROM ladder WHERE rank > 0 AND reached >= rank * (1 - 1e-9) GROUP BY ALL
)
SELECT panel, labels, make_timestamp(eval_t) AS eval_ts, legend, value FROM points
