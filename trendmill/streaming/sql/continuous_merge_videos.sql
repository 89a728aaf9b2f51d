WITH applied AS (
    SELECT * EXCLUDE (delivery)
    FROM {{daily_video_winners}}
    QUALIFY song_id IS NULL OR row_number() OVER (PARTITION BY song_id ORDER BY delivery DESC) = 1
)
FROM silver_videos ANTI JOIN applied USING (song_id)
UNION ALL
FROM applied
