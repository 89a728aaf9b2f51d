SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, id DESC) AS INTEGER) AS recency,
    id, table_name, last_sync_time, current_sync_time, records_synced, status
FROM sync_watermark
QUALIFY recency <= 10
