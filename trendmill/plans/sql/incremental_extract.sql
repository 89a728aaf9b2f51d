WITH source AS (
    SELECT 'bronze_videos' AS table_name, ingestion_id, created_at, strlen(raw_json) AS json_bytes
    FROM bronze_videos
    UNION ALL
    SELECT 'bronze_categories', ingestion_id, created_at, strlen(raw_json) FROM bronze_categories
    UNION ALL
    SELECT 'ingestion_audit', ingestion_id, created_at, strlen(error_details) FROM ingestion_audit
)
SELECT *, rank() OVER (PARTITION BY table_name ORDER BY created_at) AS extract_rank
FROM source
WHERE {{is_new source.table_name}}
