SELECT run_id,
    CASE WHEN onward IS NULL THEN 'rooted' WHEN list_contains(trail, onward) THEN 'cyclic'
         ELSE 'broken' END AS status,
    if(status = 'cyclic', NULL, reached) AS root_run_id,
    if(status = 'cyclic', NULL, len(trail) - 1)::INT AS depth
FROM ${lineage}
QUALIFY len(trail) = max(len(trail)) OVER (PARTITION BY run_id)
