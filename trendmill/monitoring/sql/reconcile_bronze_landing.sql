WITH bronze AS {{bronze_rows}},
landing AS (
    SELECT 'videos' AS feed, ingestion_id, region, raw_json FROM landing_videos
    UNION ALL
    SELECT 'categories', ingestion_id, region, raw_json FROM landing_categories
),
due AS (
    SELECT feed, ingestion_id, region,
        count(*) FILTER (mark IS NOT NULL AND (created_at IS NULL OR created_at <= mark)) AS due_rows
    FROM (SELECT *, {{mark 'bronze_' || bronze.feed}} AS mark FROM bronze)
    GROUP BY ALL
),
landed AS (SELECT feed, ingestion_id, region, count(*) AS landed FROM landing GROUP BY ALL),
altered AS (
    SELECT feed, ingestion_id, region, count(*) AS altered
    FROM landing ANTI JOIN bronze USING (feed, ingestion_id, region, raw_json)
    GROUP BY ALL
)
SELECT feed, ingestion_id, region, due_rows,
    coalesce(landed, 0) AS landed_rows,
    coalesce(altered, 0) AS altered_rows,
    CASE WHEN landed_rows < due_rows THEN 'missing' WHEN landed_rows > due_rows THEN 'surplus'
        WHEN altered_rows > 0 THEN 'altered' END AS verdict
FROM due
LEFT JOIN landed USING (feed, ingestion_id, region)
LEFT JOIN altered USING (feed, ingestion_id, region)
WHERE verdict IS NOT NULL
