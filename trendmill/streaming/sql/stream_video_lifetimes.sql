SELECT song_id, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
    first(region ORDER BY seen_at, region) AS first_region,
    count(DISTINCT region) AS regions, count(DISTINCT day) AS days,
    min(position) AS best_position, first(seen_at ORDER BY position, seen_at) AS best_position_at,
    max(song_view_count) AS peak_views
FROM {{sightings}}
GROUP BY song_id
