SELECT song_id, video.region, title, channel_id, song_view_count, number AS category_id,
    category_title, category_assignable,
    CASE WHEN category.category_id IS NOT NULL THEN 'matched' WHEN number IS NOT NULL THEN 'unknown'
        WHEN video.category_id IS NOT NULL THEN 'invalid' ELSE 'missing' END AS link
FROM (SELECT *, {{integer category_id}} AS number FROM silver_videos) AS video
LEFT JOIN silver_categories AS category ON category.category_id = number
