WITH lists AS (
    SELECT started_at, 'region' AS kind,
        string_split(upper(coalesce(region_list, 'US,GB,CA,DE,FR,IN,JP,KR,MX,RU')), ',') AS entries
    FROM run_settings
    UNION ALL
    SELECT started_at, 'table',
        string_split(coalesce(table_list, 'bronze_videos,bronze_categories'), ',')
    FROM run_settings
),
kept AS (
    SELECT started_at, kind, {{trimmed typed}} AS entry, min(place) AS place
    FROM (SELECT *, unnest(entries) AS typed, generate_subscripts(entries, 1) AS place FROM lists)
    GROUP BY ALL
)
SELECT started_at, kind, entry,
    CAST(row_number() OVER (PARTITION BY started_at, kind ORDER BY place) AS INTEGER) AS position
FROM kept
WHERE entry <> ''
