-- The argument is the next mark.
SELECT *, {{iso_text last_sync_time}} AS last_sync_text,
    if(last_sync_time IS NULL, 'full', 'incremental') AS sync_mode,
    TIMESTAMP {{it}} AS current_sync_time
FROM (
    SELECT table_name, {{mark known.table_name}} AS last_sync_time
    FROM (
        SELECT table_name FROM sync_watermark
        UNION
        SELECT unnest(['bronze_videos', 'bronze_categories', 'ingestion_audit', 'api_calls'])
    ) AS known
)
