WITH envelopes AS (
    SELECT *, doc -> '$._pipeline_metadata' AS stamp,
        [item ->> '$.id' FOR item IN json_extract(doc, '$.items[*]')] AS ids
    FROM {{documents bronze_videos}}
),
broken AS (
    SELECT ingestion_id, region, ingestion_timestamp, unnest([
        if(created_at IS NULL, 'no_created_at', NULL),
        if(doc IS NULL, 'unreadable', NULL),
        if(len(ids) = 0, 'no_items', NULL),
        if(len(ids) <> coalesce(video_count, -1), 'count_mismatch', NULL),
        if(doc IS NOT NULL AND json_type(stamp) IS DISTINCT FROM 'OBJECT', 'no_stamp', NULL),
        if(json_type(stamp) = 'OBJECT' AND (
            (stamp ->> '$.ingestion_id') = ingestion_id
            AND (stamp ->> '$.region') = region
            AND {{utc_time stamp ->> '$.ingestion_timestamp'}} = ingestion_timestamp
        ) IS NOT TRUE, 'stamp_mismatch', NULL),
        if(list_count(ids) < len(ids), 'missing_id', NULL),
        if(list_unique(ids) < list_count(ids), 'repeated_id', NULL)
    ]) AS rule
    FROM envelopes
)
FROM broken WHERE rule IS NOT NULL
