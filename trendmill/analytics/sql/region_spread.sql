WITH arrivals AS (SELECT song_id, region, epoch_us(min(seen_at)) AS time FROM {{sightings}} GROUP BY ALL)
SELECT a.region AS from_region, b.region AS to_region, count(*) AS shared_videos,
    count(*) FILTER (a.time < b.time) AS led_videos,
    count(*) FILTER (a.time = b.time) AS tied_videos,
    median((b.time - a.time) / 3.6e9) FILTER (a.time < b.time) AS median_lag_hours
FROM arrivals AS a JOIN arrivals AS b USING (song_id)
WHERE a.region <> b.region
GROUP BY ALL
