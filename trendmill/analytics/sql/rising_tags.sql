WITH seen AS {{sightings}},
daily AS (
    SELECT region, day, tag, count(DISTINCT song_id) AS videos
    FROM (SELECT *, unnest({{tag_list song_tags}}) AS tag FROM seen)
    GROUP BY ALL
),
gains AS (
    SELECT daily.*, coalesce(earlier, 0) AS previous_videos, videos - previous_videos AS gain
    FROM daily
    SEMI JOIN (SELECT region, day + 1 AS day FROM seen) USING (region, day)
    LEFT JOIN (SELECT region, day + 1 AS day, tag, videos AS earlier FROM daily) USING (region, day, tag)
)
SELECT region, day,
    CAST(row_number() OVER (PARTITION BY region, day ORDER BY gain DESC, tag) AS INTEGER) AS place,
    tag, videos, previous_videos, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
