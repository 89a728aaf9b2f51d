SELECT feed, CAST(ingestion_timestamp AS DATE) AS day, count(*) AS loads,
    count(*) FILTER (created_at IS NULL) AS undated_loads,
    count(*) FILTER (created_at > ingestion_timestamp + INTERVAL 6 HOURS) AS late_loads,
    median(delay) AS median_seconds, quantile_cont(delay, 0.99) AS p99_seconds,
    max(delay) AS max_seconds
FROM (
    SELECT *, (epoch_us(created_at) - epoch_us(ingestion_timestamp)) / 1e6 AS delay
    FROM {{bronze_rows}}
)
GROUP BY ALL
