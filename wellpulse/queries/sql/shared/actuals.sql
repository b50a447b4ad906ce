-- Per registered well and day, the valid reading loaded last.
SELECT *, count(*) OVER (PARTITION BY id_well, prod_date) AS versions
FROM (SELECT DISTINCT * FROM well_production) JOIN wells USING (id_well)
WHERE prod_date IS NOT NULL AND isfinite(prod) AND prod >= 0
QUALIFY row_number() OVER (PARTITION BY id_well, prod_date ORDER BY reading_id DESC) = 1
