WITH items AS (
    SELECT 'videos' AS feed, * FROM {{video_items landing_videos}}
    UNION ALL BY NAME
    SELECT 'categories' AS feed, * FROM {{category_items landing_categories}}
),
landed AS (
    SELECT 'videos' AS feed, * FROM landing_videos
    UNION ALL BY NAME
    SELECT 'categories' AS feed, * FROM landing_categories
)
SELECT feed, ingestion_id, region, created_at, 'bad_value' AS reason, position,
    unnest(bad_values)[1] AS column_name, unnest(bad_values)[2] AS bad_value
FROM items
UNION ALL
SELECT feed, ingestion_id, region, created_at, 'unreadable_payload', NULL, NULL, NULL
FROM {{documents landed}}
WHERE doc IS NULL
