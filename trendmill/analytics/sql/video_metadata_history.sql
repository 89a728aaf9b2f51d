WITH per_run AS (
    SELECT song_id, seen_at, title, song_tags, category_id, [title, song_tags, category_id] AS state
    FROM {{sightings}}
    QUALIFY region = min(region) OVER (PARTITION BY song_id, seen_at)
),
changes AS (
    FROM per_run
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY song_id ORDER BY seen_at)
)
SELECT song_id, CAST(row_number() OVER in_time AS INTEGER) AS version, title, song_tags,
    category_id, seen_at AS valid_from, lead(seen_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY song_id ORDER BY seen_at)
