SELECT channel_id, count(*) AS videos,
    CAST(sum(coalesce(song_view_count, 0)) AS BIGINT) AS total_views,
    CAST(sum(coalesce(song_like_count, 0)) AS BIGINT) AS total_likes,
    CAST(sum(coalesce(song_comment_count, 0)) AS BIGINT) AS total_comments,
    max(seen_at) AS last_seen
FROM (
    FROM {{sightings}}
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY seen_at DESC, region) = 1
)
GROUP BY channel_id
