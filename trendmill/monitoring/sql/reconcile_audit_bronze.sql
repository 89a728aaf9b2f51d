WITH audit AS (SELECT id, started_at, error_details AS raw_json FROM ingestion_audit),
facts AS (
    SELECT started_at AS run_time, id, doc FROM {{documents audit}}
    UNION ALL BY NAME
    SELECT ingestion_timestamp AS run_time, feed FROM {{bronze_rows}}
)
SELECT run_time, count(id) AS audit_rows,
    count(*) FILTER (feed = 'videos') AS video_rows,
    count(*) FILTER (feed = 'categories') AS category_rows,
    first({{integer doc ->> '$.trending_loaded'}} ORDER BY id DESC) AS claimed_videos,
    first({{integer doc ->> '$.categories_loaded'}} ORDER BY id DESC) AS claimed_categories,
    CASE
        WHEN audit_rows = 0 THEN 'unaudited'
        WHEN claimed_videos = video_rows AND claimed_categories = category_rows THEN 'match'
        WHEN video_rows = 0 AND category_rows = 0 THEN 'not_in_bronze'
        ELSE 'mismatch'
    END AS verdict
FROM facts
GROUP BY run_time
