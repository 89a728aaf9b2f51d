WITH changes AS (
    SELECT *, (category_title, category_assignable) AS state
    FROM {{listed_categories}}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY region, category_id ORDER BY seen_at)
)
SELECT region, category_id, CAST(row_number() OVER in_time AS INTEGER) AS version, category_title,
    category_assignable, seen_at AS valid_from, lead(seen_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY region, category_id ORDER BY seen_at)
