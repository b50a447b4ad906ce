SELECT id_well, prod_date, reading_id, prod, hours_on, pressure_bar, versions FROM ${actuals}
