-- One typed row per region, run and category in bronze.
SELECT *, CAST(seen_at AS DATE) AS day
FROM {{category_items bronze_categories}}
WHERE category_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region, seen_at, category_id ORDER BY position, search_etag
) = 1
