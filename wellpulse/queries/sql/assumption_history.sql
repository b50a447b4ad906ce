WITH edits AS (
    SELECT DISTINCT * REPLACE (edited_at AT TIME ZONE 'UTC' AS edited_at) FROM scenario_edits
), linked AS (
    SELECT *, row_number() OVER in_order::INT AS version, lag(edits) OVER in_order AS earlier,
        lead(edited_at) OVER in_order AS valid_to
    FROM edits
    WINDOW in_order AS (PARTITION BY scenario_id, id_well ORDER BY edited_at, edit_id)
)
SELECT edit_id, scenario_id, id_well, engineer_id, version, edited_at AS valid_from, valid_to,
    CASE WHEN removed THEN 'remove' WHEN version = 1 OR earlier.removed THEN 'add'
         ELSE 'update' END AS change,
    if(change <> 'update', [],
       if(turn_on_date IS DISTINCT FROM earlier.turn_on_date, ['turn_on_date'], [])
       || if(down_from IS DISTINCT FROM earlier.down_from, ['down_from'], [])
       || if(down_to IS DISTINCT FROM earlier.down_to, ['down_to'], [])) AS changed_fields
FROM linked
