WITH parsed AS (
    SELECT snapshot_id, if(json_valid(targets_json), targets_json, NULL) -> '/data/activeTargets'
        AS targets, if(json_valid(datasource_json), datasource_json, NULL) AS datasource
    FROM health_snapshots
), findings AS (
    SELECT snapshot_id, list_transform(['api', 'node-exporter'], lambda job:
            if(json_type(targets) = 'ARRAY', coalesce(list_transform(
                list_filter(try_cast(targets AS JSON[]), lambda x: (x ->> '/labels/job') = job),
                lambda x: coalesce(x ->> 'health', 'unknown'))[1], 'missing'), 'unreadable'))
            AS healths,
        if(json_type(datasource) = 'OBJECT', coalesce(datasource ->> 'status', 'unknown'),
           'unreadable') AS datasource_status
    FROM parsed
)
SELECT snapshot_id, healths[1] AS api_health, healths[2] AS node_health, datasource_status,
    healths = ['up', 'up'] AND datasource_status = 'OK' AS passed
FROM findings
