WITH winners AS (
    SELECT * EXCLUDE (seen_at, created_at, position, bad_values), left(created_at, 10) AS delivery
    FROM {{category_items landing_categories}}
    WHERE len(bad_values) = 0
    QUALIFY {{is_latest delivery, category_id}}
),
applied AS (
    SELECT * EXCLUDE (delivery)
    FROM winners
    QUALIFY category_id IS NULL
        OR row_number() OVER (PARTITION BY category_id ORDER BY delivery DESC) = 1
)
FROM silver_categories ANTI JOIN applied USING (category_id)
UNION ALL
FROM applied
