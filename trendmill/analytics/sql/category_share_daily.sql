WITH counts AS (
    SELECT day, region, {{integer category_id}} AS category_id, count(*) AS sightings,
        count(DISTINCT song_id) AS videos
    FROM {{sightings}}
    GROUP BY ALL
),
titles AS (FROM {{listed_categories}} WHERE category_title IS NOT NULL)
SELECT day, region, category_id,
    (
        SELECT arg_max(category_title, seen_at) FROM titles
        WHERE region = counts.region AND category_id = counts.category_id AND day <= counts.day
    ) AS category_title,
    sightings, videos, sightings / sum(sightings) OVER (PARTITION BY day, region) AS share
FROM counts
