SELECT CAST(grouping(region, category_id, language) AS INTEGER) AS level,
    region, category_id, language, count(*) AS videos, count(DISTINCT channel_id) AS channels,
    CAST(sum(coalesce(song_view_count, 0)) AS BIGINT) AS total_views,
    sum(song_like_count) FILTER (rated) / sum(song_view_count) FILTER (rated) AS like_rate
FROM (
    SELECT * REPLACE ({{integer category_id}} AS category_id),
        lower(string_split(song_default_language, '-')[1]) AS language,
        song_like_count IS NOT NULL AND song_view_count > 0 AS rated
    FROM silver_videos
)
GROUP BY CUBE (region, category_id, language)
HAVING videos > 0
