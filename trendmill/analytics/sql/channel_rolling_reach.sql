WITH seen AS {{sightings}}
SELECT channel_id, today.day, count(DISTINCT song_id) FILTER (seen.day = today.day) AS videos_today,
    count(*) AS sightings_7d, count(DISTINCT song_id) AS videos_7d,
    count(DISTINCT region) AS regions_7d
FROM (SELECT DISTINCT channel_id, day FROM seen) AS today
JOIN seen USING (channel_id)
WHERE today.day - seen.day BETWEEN 0 AND 6
GROUP BY ALL
