SELECT ingestion_id, region, ingestion_timestamp, sha256(raw_json) AS payload_sha256, video_count,
    source, created_at, CAST(created_at AS DATE) AS created_day, count(*) OVER same AS copies
FROM bronze_videos
WINDOW same AS (PARTITION BY ingestion_id, region, ingestion_timestamp, raw_json)
QUALIFY row_number() OVER (same ORDER BY created_at, video_count, source) = 1
