SELECT DISTINCT reading_id, id_well, prod_date, prod,
    CASE WHEN id_well IS NULL OR prod_date IS NULL THEN 'missing_key'
         WHEN id_well NOT IN (SELECT id_well FROM wells) THEN 'unknown_well'
         WHEN prod IS NULL OR NOT isfinite(prod) OR prod < 0 THEN 'bad_volume'
         WHEN reading_id IN (SELECT reading_id FROM ${actuals}) THEN 'current'
         ELSE 'superseded' END AS outcome
FROM well_production
