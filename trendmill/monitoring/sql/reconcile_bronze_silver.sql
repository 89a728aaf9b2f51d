WITH listed AS (
    SELECT song_id, max(ingestion_time) AS bronze_time
    FROM {{video_items bronze_videos}}
    WHERE len(bad_values) = 0 AND song_id IS NOT NULL
    GROUP BY song_id
)
SELECT listed.song_id, bronze_time, ingestion_time AS silver_time,
    if(silver.song_id IS NULL, 'missing', 'stale') AS verdict
FROM listed LEFT JOIN silver_videos AS silver ON silver.song_id = listed.song_id
WHERE silver.song_id IS NULL OR bronze_time > coalesce(ingestion_time, '-infinity')
