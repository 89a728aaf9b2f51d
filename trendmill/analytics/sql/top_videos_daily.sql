SELECT day, region,
    CAST(row_number() OVER (PARTITION BY day, region ORDER BY max(song_view_count) DESC, song_id)
        AS INTEGER) AS place,
    song_id, last(title ORDER BY seen_at) AS title, max(song_view_count) AS views,
    min(position) AS best_position
FROM {{sightings}}
WHERE song_view_count IS NOT NULL
GROUP BY day, region, song_id
QUALIFY place <= 10
