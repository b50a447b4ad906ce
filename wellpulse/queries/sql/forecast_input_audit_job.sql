WITH days AS (
    SELECT run_id, prod_date, arg_max(prod, reading_id) AS present, arg_max(prod, reading_id)
        FILTER ((loaded_at AT TIME ZONE 'UTC')::DATE <= issued_on) AS known
    FROM forecast_runs JOIN well_production USING (id_well) JOIN wells USING (id_well)
    WHERE prod_date < issued_on AND isfinite(prod) AND prod >= 0
    GROUP BY ALL
), ranked AS (
    SELECT run_id, id_well,
        row_number() OVER (PARTITION BY id_well ORDER BY issued_on DESC, run_id DESC) AS age
    FROM forecast_runs
)
SELECT run_id, id_well, count(known) AS known_days, count(present) - count(known) AS late_days,
    count(*) FILTER (known <> present) AS corrected_days, coalesce(sum(known), 0) AS known_total,
    coalesce(sum(present), 0) AS present_total,
    min(age) = 1 AND late_days + corrected_days > 0 AS needs_reissue
FROM ranked LEFT JOIN days USING (run_id)
GROUP BY run_id, id_well
