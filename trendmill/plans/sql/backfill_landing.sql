WITH landed AS (
    SELECT 'videos' AS feed, ingestion_id, region, sha256(raw_json) FROM landing_videos
    UNION
    SELECT 'categories', ingestion_id, region, sha256(raw_json) FROM landing_categories
),
absent AS (
    SELECT feed, ingestion_id, region, sha256(raw_json) AS payload_sha256
    FROM (SELECT *, {{mark 'bronze_' || bronze.feed}} AS mark FROM {{bronze_rows}} AS bronze)
    WHERE coalesce(created_at, mark) <= mark
    EXCEPT
    FROM landed
)
SELECT absent.*, coalesce(cause, 'missing') AS cause
FROM absent
LEFT JOIN (SELECT DISTINCT feed, ingestion_id, region, 'changed' AS cause FROM landed) AS known
    USING (feed, ingestion_id, region)
