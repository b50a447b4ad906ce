WITH seen AS (
    SELECT *, 300000000 AS width
    FROM ${windowed_samples}
    WHERE job = 'node-exporter' AND metric IN ('node_disk_read_bytes_total',
        'node_disk_written_bytes_total', 'node_disk_io_time_seconds_total')
)
SELECT instance, eval_ts,
    sum(rate) FILTER (metric = 'node_disk_read_bytes_total') AS read_bytes_per_s,
    sum(rate) FILTER (metric = 'node_disk_written_bytes_total') AS written_bytes_per_s,
    100 * max(rate) FILTER (metric = 'node_disk_io_time_seconds_total') AS busiest_pct
FROM ${rates}
GROUP BY ALL
