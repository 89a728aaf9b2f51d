-- The typed video items of a table, and the bad values of each.
SELECT
    * EXCLUDE (item, stamp_time),
    [
        pair FOR pair IN [
            ['song_published_dt', if(song_published_dt IS NULL, item ->> '$.snippet.publishedAt', NULL)],
            ['song_like_count', if(song_like_count IS NULL, item ->> '$.statistics.likeCount', NULL)],
            ['song_view_count', if(song_view_count IS NULL, item ->> '$.statistics.viewCount', NULL)],
            ['song_comment_count', if(song_comment_count IS NULL, item ->> '$.statistics.commentCount', NULL)],
            ['song_favourite_count', if(song_favourite_count IS NULL, item ->> '$.statistics.favoriteCount', NULL)],
            ['ingestion_time', if(ingestion_time IS NULL, stamp_time, NULL)]
        ] IF pair[2] IS NOT NULL
    ] AS bad_values
FROM (
    SELECT
        ingestion_timestamp AS seen_at, created_at, position, item, stamp_time,
        item ->> '$.id' AS song_id,
        ingestion_id,
        region,
        item ->> '$.etag' AS song_etag,
        item ->> '$.kind' AS song_kind,
        item ->> '$.snippet.tags' AS song_tags,
        item ->> '$.snippet.title' AS title,
        item ->> '$.snippet.channelId' AS channel_id,
        item ->> '$.snippet.categoryId' AS category_id,
        item ->> '$.snippet.thumbnails' AS thumbnail_details,
        item ->> '$.snippet.description' AS song_desc,
        {{utc_time item ->> '$.snippet.publishedAt'}} AS song_published_dt,
        item ->> '$.snippet.channelTitle' AS channel_title,
        item ->> '$.snippet.defaultAudioLanguage' AS song_default_language,
        {{integer item ->> '$.statistics.likeCount'}} AS song_like_count,
        {{integer item ->> '$.statistics.viewCount'}} AS song_view_count,
        {{integer item ->> '$.statistics.commentCount'}} AS song_comment_count,
        {{integer item ->> '$.statistics.favoriteCount'}} AS song_favourite_count,
        item ->> '$.contentDetails.duration' AS song_duration,
        item ->> '$.contentDetails.dimension' AS song_dimension,
        item ->> '$.contentDetails.definition' AS song_definition,
        search_etag,
        response_type,
        {{utc_time stamp_time}} AS ingestion_time
    FROM {{items {{it}}}}
)
