SELECT month, ['well', 'field', 'asset', 'total'][1 + bit_count(grouping(asset, field, id_well))]
    AS level, asset, field, id_well, sum(prod) AS prod_total, count(*) AS well_days,
    count(DISTINCT id_well) AS well_count
FROM (SELECT *, date_trunc('month', prod_date)::DATE AS month FROM ${actuals})
GROUP BY month, ROLLUP (asset, field, id_well)
