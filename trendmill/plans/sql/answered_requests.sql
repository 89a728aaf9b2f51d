-- Every request of the waiting runs with its recorded answer, if there is one.
FROM (
    SELECT started_at, unnest(['videos', 'categories']) AS feed, entry AS region
    FROM {{split_setting_lists}}
    WHERE kind = 'region'
)
LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (started_at, feed, region)
