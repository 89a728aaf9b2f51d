SELECT region, time_bucket(INTERVAL 6 HOURS, seen_at) AS window_start, count(*) AS sightings,
    count(DISTINCT song_id) AS videos, count(DISTINCT channel_id) AS channels,
    max(song_view_count) AS max_views
FROM {{sightings}}
GROUP BY ALL
