WITH named AS (
    SELECT substr(list_filter(string_split(substr(url, length(path) + 2), '&'),
        lambda piece: starts_with(piece, 'id_well='))[-1], 9) AS id_well
    FROM ${counted_requests}
    WHERE path = '/api/v1/forecast'
)
SELECT id_well, count(*) AS requests
FROM named
WHERE id_well <> ''
GROUP BY id_well
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
