SELECT round_start, count(*) AS total_tables,
    count(*) FILTER (status = 'SUCCESS') AS successful_tables,
    total_tables - successful_tables AS failed_tables,
    CAST(sum(coalesce(records_synced, 0)) AS BIGINT) AS total_records
FROM (
    SELECT *, time_bucket(INTERVAL 12 HOURS, current_sync_time) AS round_start
    FROM sync_watermark
    QUALIFY id = max(id) OVER (PARTITION BY round_start, table_name)
)
GROUP BY round_start
