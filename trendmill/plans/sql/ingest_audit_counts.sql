-- The new audit rows without their ids and completion times.
SELECT
    strftime(started_at, '%Y%m%d_%H%M%S') AS ingestion_id,
    started_at,
    count(*) FILTER (feed = 'videos') AS total_regions,
    count(*) FILTER (feed = 'videos' AND outcomes.status = 'success') AS success_count,
    total_regions - success_count AS failed_count,
    if(failed_count > 0, 'PARTIAL_SUCCESS', 'SUCCESS') AS status,
    CAST(json_object(
        'trending_loaded', success_count,
        'categories_loaded', count(*) FILTER (feed = 'categories' AND outcomes.status = 'success'),
        'failed_regions', failed_count
    ) AS VARCHAR) AS error_details
FROM run_settings LEFT JOIN {{fetch_outcomes}} AS outcomes USING (started_at)
GROUP BY started_at
