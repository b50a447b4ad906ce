-- The rate of every series in "seen", which has windowed samples and the window's width.
WITH paired AS (
    SELECT *, lag(value) OVER (PARTITION BY series, eval_t ORDER BY t) AS earlier
    FROM seen
    WHERE t >= eval_t - width
), windows AS (
    SELECT * EXCLUDE (t, value, earlier), count(*) AS n, min(t) AS first_t, max(t) AS last_t,
        arg_min(value, t) AS opening,
        arg_max(value, t) - arg_min(value, t) + sum(if(earlier > value, earlier, 0)) AS increase
    FROM paired
    GROUP BY ALL
    HAVING count(*) >= 2
), gaps AS (
    SELECT *, last_t - first_t AS span, first_t - (eval_t - width) AS to_start,
        eval_t - last_t AS to_end,
        if(10 * to_start * (n - 1) >= 11 * span, span / (n - 1) / 2, to_start) AS reach,
        if(increase > 0 AND opening >= 0, least(reach, span * opening / increase), reach) AS a,
        if(10 * to_end * (n - 1) >= 11 * span, span / (n - 1) / 2, to_end) AS b
    FROM windows
)
SELECT *, make_timestamp(eval_t) AS eval_ts,
    increase * (span + a + b) / span / (width / 1e6) AS rate
FROM gaps
