-- The argument is the time of the run.
WITH answers AS {{answered_requests}},
bronze AS (
    SELECT *, ingestion_timestamp AS created_at FROM {{stamped answers}}
    UNION ALL BY NAME
    SELECT 'videos' AS feed, * FROM bronze_videos
    UNION ALL BY NAME
    SELECT 'categories' AS feed, * FROM bronze_categories
),
copied AS (
    SELECT feed, ingestion_id, region, raw_json
    FROM bronze
    WHERE {{is_new 'bronze_' || bronze.feed}} AND coalesce(created_at <= {{it}}, true)
),
all_videos AS (FROM landing_videos UNION ALL BY NAME FROM copied WHERE feed = 'videos'),
all_categories AS (FROM landing_categories UNION ALL BY NAME FROM copied WHERE feed = 'categories')
SELECT song_id, video.ingestion_id, video.region, title, song_view_count, video.ingestion_time,
    category_title
FROM {{merged_videos all_videos}} AS video
LEFT JOIN {{merged_categories all_categories}} AS category
    ON category.category_id = {{integer video.category_id}}
