-- The typed category items of a table, and the bad values of each.
SELECT
    * EXCLUDE (item, stamp_time),
    [
        pair FOR pair IN [
            ['category_id', if(category_id IS NULL, item ->> '$.id', NULL)],
            ['category_assignable', if(category_assignable IS NULL, item ->> '$.snippet.assignable', NULL)],
            ['ingestion_time', if(ingestion_time IS NULL, stamp_time, NULL)]
        ] IF pair[2] IS NOT NULL
    ] AS bad_values
FROM (
    SELECT
        ingestion_timestamp AS seen_at, created_at, position, item, stamp_time,
        {{integer item ->> '$.id'}} AS category_id,
        ingestion_id,
        region,
        item ->> '$.etag' AS category_etag,
        item ->> '$.kind' AS category_kind,
        item ->> '$.snippet.title' AS category_title,
        item ->> '$.snippet.channelId' AS category_channel_id,
        CASE item ->> '$.snippet.assignable' WHEN 'true' THEN true WHEN 'false' THEN false END
            AS category_assignable,
        search_etag,
        response_type,
        {{utc_time stamp_time}} AS ingestion_time
    FROM {{items {{it}}}}
)
