WITH matches AS (
    SELECT *, instance AS alert, 300 AS hold_s FROM ${daily_uptime} WHERE round(value, 9) < 0.995
)
FROM ${held}
