-- The loaded bronze categories without their time of loading.
SELECT ingestion_id, region, ingestion_timestamp, raw_json, source
FROM {{stamped api_responses}}
WHERE feed = 'categories'
