WITH runs (feed, layer, run_time) AS (
    SELECT feed, 'bronze', ingestion_timestamp FROM {{bronze_rows}}
    UNION ALL SELECT 'videos', 'landing', {{utc_time ingestion_timestamp}} FROM landing_videos
    UNION ALL SELECT 'categories', 'landing', {{utc_time ingestion_timestamp}} FROM landing_categories
    UNION ALL SELECT 'videos', 'silver', ingestion_time FROM silver_videos
    UNION ALL SELECT 'categories', 'silver', ingestion_time FROM silver_categories
)
SELECT *, (max(epoch_us(newest_run)) OVER (PARTITION BY feed) - epoch_us(newest_run)) / 3.6e9
    AS hours_behind
FROM (SELECT feed, layer, count(*) AS row_count, max(run_time) AS newest_run FROM runs GROUP BY ALL)
