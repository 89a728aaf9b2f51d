SELECT procedure_name, CAST(started_at AS DATE) AS day, count(*) AS calls,
    count(*) FILTER (status = 'SUCCESS' AND NOT merged) AS idle_calls,
    count(*) FILTER (merged) AS merged_calls,
    count(*) FILTER (status = 'FAILED') AS failed_calls,
    count(*) FILTER (status = 'RUNNING') AS open_calls,
    CAST(sum(if(merged, coalesce(rows_inserted, 0) + coalesce(rows_updated, 0), 0)) AS BIGINT)
        AS rows_merged,
    median(seconds) FILTER (merged) AS median_seconds,
    max(seconds) FILTER (merged) AS max_seconds
FROM (
    SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS seconds,
        status = 'SUCCESS' AND error_message IS DISTINCT FROM 'No new data in stream' AS merged
    FROM process_log
)
GROUP BY ALL
