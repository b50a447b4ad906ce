SELECT request_id, status, if(status = 200, query_day, NULL) AS query_date,
    if(status = 200, [{'id_well': 'WELL-001'}, {'id_well': 'WELL-002'}, {'id_well': 'WELL-003'}],
       NULL) AS listing
FROM ${checked_calls}
WHERE resource = 'wells'
