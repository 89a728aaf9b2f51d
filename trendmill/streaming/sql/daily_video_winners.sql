-- The winners of each daily delivery of landing videos.
SELECT * EXCLUDE (seen_at, created_at, position, bad_values), left(created_at, 10) AS delivery
FROM {{video_items landing_videos}}
WHERE len(bad_values) = 0
QUALIFY {{is_latest delivery, song_id}}
