-- The outcomes of a working and an idle refresh, without their log ids.
WITH winners AS (
    SELECT 'merge_videos' AS procedure_name, song_id IN (SELECT song_id FROM silver_videos) AS known
    FROM {{winning_videos landing_videos}}
    UNION ALL
    SELECT 'merge_categories', category_id IN (SELECT category_id FROM silver_categories)
    FROM {{winning_categories landing_categories}}
),
calls (call_no, procedure_name, busy) AS (
    SELECT 1, 'merge_videos', count(*) > 0 FROM landing_videos
    UNION ALL SELECT 1, 'merge_categories', count(*) > 0 FROM landing_categories
    UNION ALL SELECT 2, unnest(['merge_videos', 'merge_categories']), false
)
SELECT
    call_no,
    calls.procedure_name,
    'SUCCESS' AS status,
    count(winners.procedure_name) FILTER (known IS NOT TRUE) AS rows_inserted,
    count(*) FILTER (known) AS rows_updated,
    if(busy, NULL, 'No new data in stream') AS error_message,
    if(
        busy,
        format('SUCCESS: Merged {} rows from stream.', rows_inserted + rows_updated),
        'SUCCESS: No new data in stream. Skipped.'
    ) AS message
FROM calls LEFT JOIN winners ON busy AND winners.procedure_name = calls.procedure_name
GROUP BY call_no, calls.procedure_name, busy
