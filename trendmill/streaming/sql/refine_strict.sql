WITH arrived AS (
    SELECT 'videos' AS feed, * FROM {{deliveries landing_videos}}
    UNION ALL
    SELECT 'categories', * FROM {{deliveries landing_categories}}
),
items AS (
    SELECT item.*, call_no
    FROM (
        SELECT 'videos' AS feed, created_at, song_id AS id, len(bad_values) > 0 AS bad
        FROM {{video_items landing_videos}}
        UNION ALL
        SELECT 'categories', created_at, CAST(category_id AS VARCHAR), len(bad_values) > 0
        FROM {{category_items landing_categories}}
    ) AS item
    JOIN arrived ON arrived.feed = item.feed AND delivery IS NOT DISTINCT FROM left(created_at, 10)
),
stored AS (
    SELECT 'videos' AS feed, song_id AS id FROM silver_videos
    UNION ALL
    SELECT 'categories', CAST(category_id AS VARCHAR) FROM silver_categories
),
calls AS (
    SELECT *, bool_or(
        unreadable > 0 OR (feed, call_no) IN (SELECT feed, call_no FROM items WHERE bad)
    ) OVER (PARTITION BY feed ORDER BY call_no) AS blocked
    FROM arrived
),
gained AS (
    SELECT feed, min(call_no) AS call_no
    FROM items JOIN calls USING (feed, call_no) ANTI JOIN stored USING (feed, id)
    WHERE NOT blocked
    GROUP BY feed, id, if(id IS NULL, call_no, 0)
)
SELECT
    feed, call_no, delivery,
    if(blocked, 'FAILED', 'SUCCESS') AS status,
    CAST(if(blocked, sum(input_rows) OVER (PARTITION BY feed, blocked ORDER BY call_no), input_rows)
        AS BIGINT) AS pending_rows,
    (SELECT count(*) FROM stored WHERE stored.feed = calls.feed)
        + (SELECT count(*) FROM gained WHERE feed = calls.feed AND call_no <= calls.call_no)
        AS silver_rows
FROM calls
