WITH lengths AS (
    SELECT *, CASE WHEN song_duration <> 'P' AND NOT ends_with(song_duration, 'T') AND regexp_full_match(
        song_duration, 'P(\d{1,9}D)?(T(\d{1,9}H)?(\d{1,9}M)?(\d{1,9}S)?)?'
    ) THEN list_sum([
        CAST(part[:-2] AS BIGINT) * [86400, 3600, 60, 1][instr('DHMS', part[-1])]
        FOR part IN regexp_extract_all(song_duration, '\d+[DHMS]')
    ]) END AS seconds
    FROM silver_videos
)
SELECT region,
    CASE WHEN seconds > 1200 THEN 'long' WHEN seconds >= 240 THEN 'medium'
        WHEN seconds > 0 THEN 'short' WHEN seconds = 0 THEN 'zero' ELSE 'unknown' END AS band,
    count(*) AS videos, CAST(sum(seconds) AS BIGINT) AS total_seconds,
    avg(song_view_count) AS mean_views
FROM lengths
GROUP BY ALL
