SELECT region, seen_at, song_id, video.position, category_id,
    category.position IS NOT NULL AS matched, category_title
FROM (SELECT * REPLACE ({{integer category_id}} AS category_id) FROM {{sightings}}) AS video
LEFT JOIN {{listed_categories}} AS category USING (region, seen_at, category_id)
