SELECT tag, count(*) AS videos, count(DISTINCT channel_id) AS channels,
    CAST(sum(coalesce(song_view_count, 0)) AS BIGINT) AS total_views
FROM {{tag_uses}}
GROUP BY tag
