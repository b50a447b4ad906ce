-- Each call to the service once, with its parsed dates and how it fared.
WITH parsed AS (
    SELECT DISTINCT *, list_transform([date_start, date_end, date_query], lambda sent:
        CASE WHEN regexp_full_match(sent, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sent >= '0001'
             THEN try_cast(sent AS DATE) END) AS days
    FROM api_requests
    WHERE resource IN ('forecast', 'wells')
), judged AS (
    SELECT *, days[1] AS first_day, days[2] AS last_day, days[3] AS query_day,
        CASE WHEN api_key IS NULL THEN 'missing_key'
             WHEN api_key <> 'sample-key' THEN 'wrong_key'
             WHEN resource = 'wells' THEN CASE WHEN date_query IS NULL THEN 'missing_parameter'
                                               WHEN query_day IS NULL THEN 'bad_date' ELSE 'ok' END
             WHEN id_well IS NULL OR date_start IS NULL OR date_end IS NULL THEN 'missing_parameter'
             WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
             WHEN last_day < first_day THEN 'inverted_range'
             ELSE 'ok' END AS reason
    FROM parsed
)
SELECT *, CASE WHEN reason = 'ok' THEN 200 WHEN reason = 'inverted_range' THEN 400
               WHEN reason IN ('missing_key', 'wrong_key') THEN 403 ELSE 422 END AS status
FROM judged
