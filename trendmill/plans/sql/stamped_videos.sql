-- The loaded bronze videos without their time of loading.
SELECT ingestion_id, region, ingestion_timestamp, raw_json, video_count, source
FROM {{stamped api_responses}}
WHERE feed = 'videos'
