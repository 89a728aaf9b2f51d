WITH messages AS (
    SELECT *, list_aggregate([
        line FOR line, number IN string_split(error, chr(10))
        IF number = 1 OR line[1] NOT IN (' ', chr(9))
    ], 'string_agg', chr(10)) AS message
    FROM api_responses
    WHERE status <> 'success'
)
SELECT feed,
    regexp_replace(
        regexp_replace(message, 'https?://[^\s"]+', '<url>', 'g'),
        '([?&]key=)[A-Za-z0-9_-]+', '\1***', 'g'
    ) AS cause,
    count(DISTINCT (started_at, region)) AS failures,
    count(DISTINCT started_at) AS runs, count(DISTINCT region) AS regions,
    min(started_at) AS first_run, max(started_at) AS last_run
FROM messages
GROUP BY ALL
