-- Bronze rows of the successful, readable responses in a table. Numbers lose a fraction of zero.
SELECT
    feed,
    strftime(started_at, '%Y%m%d_%H%M%S') AS ingestion_id,
    region,
    started_at AS ingestion_timestamp,
    'youtube_data_api_v3' AS source,
    CAST(len(json_extract(doc, '$.items[*]')) AS INTEGER) AS video_count,
    regexp_replace(json_normalize(json_merge_patch(
        doc,
        json_object('_pipeline_metadata', NULL),
        json_object('_pipeline_metadata', json_object(
            'ingestion_id', ingestion_id,
            'region', region,
            'source', source,
            'ingestion_timestamp', {{iso_text started_at}},
            'video_count', if(feed = 'videos', video_count, NULL)
        ))
    )), '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g') AS raw_json
FROM {{documents {{it}}}}
WHERE status = 'success' AND doc IS NOT NULL
