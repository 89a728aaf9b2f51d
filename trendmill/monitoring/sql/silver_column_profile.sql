SELECT name AS column_name, count(cells.name) AS row_count,
    count(cells.name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(type = 'VARCHAR', count(*) FILTER (value = ''), NULL) AS empty_count,
    CAST(if(type = 'VARCHAR', max(length(value)), NULL) AS INTEGER) AS max_length
FROM pragma_table_info('silver_videos')
LEFT JOIN (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM silver_videos)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
) AS cells USING (name)
GROUP BY name, type
