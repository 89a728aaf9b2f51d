SELECT * EXCLUDE (position)
FROM (
    SELECT *, 0 AS position FROM silver_videos
    UNION ALL BY NAME
    SELECT * EXCLUDE (seen_at, created_at, bad_values)
    FROM {{video_items landing_videos}}
    WHERE len(bad_values) = 0 AND song_id IS NOT NULL
)
QUALIFY song_id IS NULL OR row_number() OVER (
    PARTITION BY song_id
    ORDER BY ingestion_time DESC, region, ingestion_id DESC, search_etag, position
) = 1
