WITH answers AS (SELECT DISTINCT * FROM api_responses)
SELECT started_at, feed, strftime(started_at, '%Y%m%d_%H%M%S') AS ingestion_id,
    count(*) AS regions_processed,
    count(*) FILTER (status = 'success') AS regions_successful,
    regions_processed - regions_successful AS regions_failed,
    CAST(coalesce(sum(len(json_extract(doc, '$.items[*]'))) FILTER (status = 'success'), 0)
        AS BIGINT) AS item_total
FROM {{documents answers}}
GROUP BY started_at, feed
