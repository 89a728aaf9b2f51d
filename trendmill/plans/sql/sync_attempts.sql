-- The ledger rows of a sync without their ids and error texts.
-- The argument selects each listed table with the new_mark.
WITH source AS (
    SELECT 'bronze_videos' AS name, created_at FROM bronze_videos
    UNION ALL SELECT 'bronze_categories', created_at FROM bronze_categories
    UNION ALL SELECT 'ingestion_audit', created_at FROM ingestion_audit
    UNION ALL SELECT 'api_calls', created_at FROM api_calls
)
SELECT listed AS table_name, {{mark listed}} AS last_sync_time,
    new_mark AS current_sync_time,
    (SELECT count(*) FROM source WHERE name = listed AND {{is_new name}}
        AND coalesce(created_at <= new_mark, true)) AS records_synced,
    if(
        listed IN ('bronze_videos', 'bronze_categories', 'ingestion_audit', 'api_calls'),
        'SUCCESS',
        'FAILED'
    ) AS status
FROM ({{it}}) AS planned (listed, new_mark)
