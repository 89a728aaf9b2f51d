WITH charts AS (SELECT region, day, song_id, min(position) AS position FROM {{sightings}} GROUP BY ALL),
steps AS (
    SELECT region, day, lag(day) OVER (PARTITION BY region ORDER BY day) AS previous_day
    FROM charts GROUP BY region, day
    QUALIFY previous_day IS NOT NULL
),
later AS (FROM steps JOIN charts USING (region, day)),
earlier AS (
    SELECT steps.*, song_id, position AS previous_position
    FROM steps JOIN charts ON charts.region = steps.region AND charts.day = steps.previous_day
)
SELECT region, day, song_id, previous_day, position, previous_position,
    CASE WHEN previous_position IS NULL THEN 'entered' WHEN position IS NULL THEN 'left'
        ELSE ['up', 'same', 'down'][2 + sign(position - previous_position)] END AS movement
FROM later FULL JOIN earlier USING (region, day, previous_day, song_id)
