WITH RECURSIVE videos AS (FROM silver_videos WHERE channel_id IS NOT NULL),
links AS (
    SELECT channel_id AS a,
        unnest(regexp_extract_all(song_desc, '/channel/([A-Za-z0-9_-]+)', 1)) AS b
    FROM videos
),
edges AS (FROM links UNION SELECT b, a FROM links),
labels (channel_id, network_id) USING KEY (channel_id) AS (
    SELECT a, a FROM (SELECT a FROM edges UNION SELECT channel_id FROM videos)
    UNION ALL
    SELECT b, min(changed.network_id)
    FROM labels AS changed
    JOIN edges ON a = changed.channel_id
    JOIN recurring.labels AS known ON known.channel_id = b
    WHERE changed.network_id < known.network_id
    GROUP BY b
)
SELECT labels.channel_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_channels,
    CAST(sum(count(videos.channel_id)) OVER (PARTITION BY network_id) AS BIGINT) AS network_videos
FROM labels LEFT JOIN videos USING (channel_id)
GROUP BY labels.channel_id, network_id
