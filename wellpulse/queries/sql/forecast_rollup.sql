SELECT month, ['well', 'field', 'asset', 'total'][1 + bit_count(grouping(asset, field, id_well))]
    AS level, asset, field, id_well, sum(prod) AS prod_total, count(DISTINCT id_well) AS well_count
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM ${run_points} WHERE age = 1)
JOIN wells USING (id_well)
GROUP BY month, ROLLUP (asset, field, id_well)
