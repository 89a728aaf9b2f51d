-- One row per element of each readable payload's items.
SELECT
    * EXCLUDE (raw_json, doc),
    doc ->> '$.etag' AS search_etag,
    doc ->> '$.kind' AS response_type,
    doc ->> '$._pipeline_metadata.ingestion_timestamp' AS stamp_time,
    unnest(json_extract(doc, '$.items[*]')) AS item,
    CAST(generate_subscripts(json_extract(doc, '$.items[*]'), 1) AS INTEGER) AS position
FROM {{documents {{it}}}}
