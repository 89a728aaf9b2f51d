-- The history of the daily video merges without their start times.
WITH winners AS (
    SELECT
        delivery,
        song_id IS NOT NULL AND (
            song_id IN (SELECT song_id FROM silver_videos WHERE song_id IS NOT NULL)
            OR row_number() OVER (PARTITION BY song_id ORDER BY delivery NULLS FIRST) > 1
        ) AS known
    FROM {{daily_video_winners}}
)
SELECT
    CAST(row_number() OVER (ORDER BY call_no DESC) AS INTEGER) AS recency,
    'merge_videos' AS task_name,
    arrived.delivery,
    'SUCCESS' AS status,
    input_rows,
    count(*) FILTER (NOT known) AS rows_inserted,
    count(*) FILTER (known) AS rows_updated
FROM {{deliveries landing_videos}} AS arrived
LEFT JOIN winners ON winners.delivery IS NOT DISTINCT FROM arrived.delivery
GROUP BY call_no, arrived.delivery, input_rows
