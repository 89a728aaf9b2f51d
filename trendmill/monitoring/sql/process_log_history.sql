SELECT row_number() OVER (ORDER BY started_at DESC, log_id DESC) AS recency,
    log_id, procedure_name, status, started_at,
    (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS seconds,
    CASE status
        WHEN 'SUCCESS' THEN if(
            error_message = 'No new data in stream',
            'SUCCESS: No new data in stream. Skipped.',
            'SUCCESS: Merged ' || (coalesce(rows_inserted, 0) + coalesce(rows_updated, 0))
                || ' rows from stream.'
        )
        WHEN 'FAILED' THEN concat('FAILED: ', error_message)
    END AS message
FROM process_log
