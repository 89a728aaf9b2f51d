SELECT channel_id,
    first(channel_title ORDER BY ingestion_time DESC, channel_title)
        FILTER (channel_title IS NOT NULL) AS channel_title,
    count(*) AS videos,
    CAST(sum(coalesce(song_view_count, 0)) AS BIGINT) AS total_views,
    CAST(sum(coalesce(song_like_count, 0)) AS BIGINT) AS total_likes,
    first(song_id ORDER BY song_view_count DESC, song_id) AS top_song_id,
    rank() OVER (ORDER BY total_views DESC) AS views_rank
FROM silver_videos
WHERE channel_id IS NOT NULL
GROUP BY channel_id
