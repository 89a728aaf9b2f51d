SELECT *, lag(seen_at) OVER in_time AS previous_at, views - lag(views) OVER in_time AS views_gained,
    views_gained / ((epoch_us(seen_at) - epoch_us(previous_at)) / 3.6e9) AS views_per_hour
FROM (SELECT song_id, seen_at, max(song_view_count) AS views FROM {{sightings}} GROUP BY ALL)
WHERE views IS NOT NULL
WINDOW in_time AS (PARTITION BY song_id ORDER BY seen_at)
QUALIFY previous_at IS NOT NULL
