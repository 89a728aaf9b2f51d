WITH attempts AS (
    SELECT *, row_number() OVER in_order AS place,
        count(*) FILTER (status = 'SUCCESS') OVER in_order AS streak,
        lead(current_sync_time) OVER in_order AS next_time
    FROM sync_watermark
    WINDOW in_order AS (PARTITION BY table_name ORDER BY current_sync_time, id)
)
SELECT first(id ORDER BY place) AS first_id, table_name,
    min(current_sync_time) AS first_failed, max(current_sync_time) AS last_failed,
    count(*) AS attempts, last(error_message ORDER BY place) AS last_error,
    last(next_time ORDER BY place) AS recovered_at
FROM attempts
WHERE status IS DISTINCT FROM 'SUCCESS'
GROUP BY table_name, streak
