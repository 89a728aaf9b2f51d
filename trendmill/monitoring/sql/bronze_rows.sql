-- Both bronze tables as one.
SELECT 'videos' AS feed, * FROM bronze_videos
UNION ALL BY NAME
SELECT 'categories' AS feed, * FROM bronze_categories
