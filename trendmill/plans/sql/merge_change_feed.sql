WITH compared AS (
    SELECT
        winner, stored,
        list_sort([
            name FOR name IN json_keys(to_json(winner))
            IF (to_json(winner) ->> name) IS DISTINCT FROM (to_json(stored) ->> name)
        ]) AS changed
    FROM {{winning_videos landing_videos}} AS winner
    LEFT JOIN silver_videos AS stored ON winner.song_id = stored.song_id
)
SELECT
    winner.song_id,
    CASE WHEN stored.song_id IS NULL THEN 'insert' WHEN len(changed) = 0 THEN 'unchanged'
        ELSE 'update' END AS action,
    if(action = 'update', list_aggregate(changed, 'string_agg', ','), NULL) AS changed_columns,
    stored.ingestion_time AS old_time,
    winner.ingestion_time AS new_time,
    stored.song_view_count AS old_views,
    winner.song_view_count AS new_views,
    coalesce(new_time < old_time, false) AS goes_back
FROM compared
