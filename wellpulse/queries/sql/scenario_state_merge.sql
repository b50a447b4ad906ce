SELECT * EXCLUDE (removed) REPLACE (edited_at AT TIME ZONE 'UTC' AS edited_at)
FROM scenario_edits
QUALIFY NOT removed AND row_number() OVER (PARTITION BY scenario_id, id_well
                                           ORDER BY edited_at DESC, edit_id DESC) = 1
