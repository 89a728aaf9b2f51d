WITH successes AS (FROM sync_watermark WHERE status = 'SUCCESS'),
chained AS (
    SELECT *, min(id) OVER (PARTITION BY table_name, current_sync_time) AS first_id, (
        SELECT max(current_sync_time) FROM successes
        WHERE table_name = this.table_name AND current_sync_time < this.current_sync_time
    ) AS expected_mark
    FROM successes AS this
)
SELECT id, table_name, last_sync_time, current_sync_time, expected_mark,
    CASE
        WHEN id <> first_id THEN 'repeat'
        WHEN last_sync_time IS NULL AND expected_mark IS NOT NULL THEN 'reload'
        WHEN last_sync_time < expected_mark THEN 'overlap'
        WHEN last_sync_time > expected_mark THEN 'gap'
    END AS problem
FROM chained
WHERE problem IS NOT NULL
