WITH charts AS (SELECT day, region, list(DISTINCT song_id) AS videos FROM {{sightings}} GROUP BY ALL)
SELECT day, a.region AS region_a, b.region AS region_b,
    len(a.videos) AS videos_a, len(b.videos) AS videos_b,
    len(list_intersect(a.videos, b.videos)) AS shared_videos,
    shared_videos / (videos_a + videos_b - shared_videos) AS jaccard
FROM charts AS a JOIN charts AS b USING (day)
WHERE a.region < b.region
