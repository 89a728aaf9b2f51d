SELECT * EXCLUDE (created_at, bad_values, day) FROM {{sightings}}
