WITH winners AS (
    SELECT * EXCLUDE (seen_at, created_at, position, bad_values)
    FROM {{video_items landing_videos}}
    WHERE len(bad_values) = 0
    QUALIFY {{is_latest song_id, region}}
)
FROM (FROM silver_videos ANTI JOIN winners USING (song_id, region) UNION ALL FROM winners)
WHERE song_id IS NOT NULL AND region IS NOT NULL
