WITH waits AS (
    SELECT *, (epoch_us(seen_at) - epoch_us(song_published_dt)) / 3.6e9 AS hours
    FROM {{sightings}}
    QUALIFY seen_at = min(seen_at) OVER (PARTITION BY song_id, region)
)
SELECT region, {{integer category_id}} AS category_id, count(*) AS videos,
    quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
    count(*) FILTER (hours <= 24) AS within_day
FROM waits
WHERE hours >= 0
GROUP BY ALL
