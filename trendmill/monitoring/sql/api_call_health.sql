SELECT feed, CAST(created_at AS DATE) AS day, count(*) AS calls,
    calls - count(http_status) AS unanswered,
    count(*) FILTER (http_status >= 400) AS errors,
    count(*) FILTER (http_status IN (403, 429)) AS throttled,
    count(*) FILTER (cached) AS cache_hits,
    quantile_cont(latency_ms, 0.5) FILTER (NOT isnan(latency_ms)) AS median_ms,
    quantile_cont(latency_ms, 0.95) FILTER (NOT isnan(latency_ms)) AS p95_ms
FROM api_calls
GROUP BY feed, day
