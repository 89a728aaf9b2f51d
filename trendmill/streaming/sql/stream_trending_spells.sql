WITH marked AS (
    SELECT *, coalesce(
        seen_at > lag(seen_at) OVER (PARTITION BY region, song_id ORDER BY seen_at)
            + INTERVAL 13 HOURS, true) AS starts
    FROM {{sightings}}
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY region, song_id ORDER BY seen_at) AS spell
    FROM marked
)
SELECT region, song_id, min(seen_at) AS spell_start, max(seen_at) AS spell_end,
    count(*) AS sightings, min(position) AS best_position
FROM numbered
GROUP BY region, song_id, spell
