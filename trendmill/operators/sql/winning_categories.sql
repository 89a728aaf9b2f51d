-- The category items of a table that win one merge, in silver form.
SELECT * EXCLUDE (seen_at, created_at, position, bad_values)
FROM {{category_items {{it}}}}
WHERE len(bad_values) = 0
QUALIFY {{is_latest category_id}}
