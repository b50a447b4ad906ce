WITH lines AS (
    SELECT scrape_id, unnest(string_split(body, chr(10))) AS line,
        generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no,
        '[A-Za-z_][A-Za-z0-9_]*="(?:[^"\\]|\\[\\"n])*"' AS pair
    FROM ${distinct_scrapes}
    WHERE succeeded
), samples AS (
    SELECT scrape_id, line_no, regexp_extract(line, '^[^{ ]+') AS metric,
        list_sort(list_transform(regexp_extract_all(line, pair), lambda found: array_to_string(
            list_transform(regexp_extract_all(found, '\\.|[^"\\]+'), lambda piece:
                CASE piece WHEN '\n' THEN chr(10) WHEN '\"' THEN '"' WHEN '\\' THEN '\'
                           ELSE piece END), ''))) AS labels,
        try_cast(ltrim(string_split(line, ' ')[-1], '+') AS DOUBLE) AS value
    FROM lines
    WHERE regexp_full_match(line, '[A-Za-z_:][A-Za-z0-9_:]*(\{(' || pair || '(,' || pair
        || ')*)?\})? (NaN|[+-]Inf|[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?)')
    UNION ALL
    SELECT scrape_id, 0, 'up', [], succeeded::DOUBLE FROM ${distinct_scrapes}
)
SELECT samples.*, s.job, instance, ts, service, env, component
FROM samples JOIN ${distinct_scrapes} s USING (scrape_id) LEFT JOIN scrape_targets USING (instance)
