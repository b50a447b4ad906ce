-- Each row of "matches" with the start of its run; runs are per "alert" and fire after hold_s.
WITH islands AS (
    SELECT *, epoch(eval_ts) / 30 - row_number() OVER (PARTITION BY alert ORDER BY eval_ts) AS run
    FROM matches
)
SELECT * EXCLUDE (alert, hold_s, run), min(eval_ts) OVER (PARTITION BY alert, run) AS active_since,
    if(epoch(eval_ts) - epoch(active_since) >= hold_s, 'firing', 'pending') AS state
FROM islands
