WITH answers AS {{answered_requests}}
SELECT
    started_at, feed, region,
    if(usable, 'success', 'failed') AS status,
    CAST(if(usable, len(json_extract(doc, '$.items[*]')), NULL) AS INTEGER) AS item_count,
    CASE
        WHEN usable THEN NULL
        WHEN recorded IS NULL THEN 'no response'
        WHEN recorded = 'success' THEN 'unreadable payload'
        ELSE left(regexp_replace(error, '([?&]key=)[A-Za-z0-9_-]+', '\1***', 'g'), 1000)
    END AS error
FROM (
    SELECT *, status AS recorded, status = 'success' AND doc IS NOT NULL AS usable
    FROM {{documents answers}}
)
