-- One row per silver video and tag.
SELECT *, unnest({{tag_list song_tags}}) AS tag
FROM (SELECT *, row_number() OVER () AS video FROM silver_videos)
