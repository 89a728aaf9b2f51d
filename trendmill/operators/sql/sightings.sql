-- One typed row per region, run and video in bronze.
SELECT *, CAST(seen_at AS DATE) AS day
FROM {{video_items bronze_videos}}
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region, seen_at, song_id ORDER BY position, search_etag, ingestion_id DESC
) = 1
