SELECT * EXCLUDE (seen_at, created_at, bad_values), len(bad_values) > 0 AS has_bad_value
FROM {{category_items landing_categories}}
