SELECT
    CAST(call_id AS VARCHAR) AS call_id,
    feed,
    region,
    CAST(http_status AS VARCHAR) AS http_status,
    CAST(if(isnan(latency_ms), NULL, latency_ms) AS VARCHAR) AS latency_ms,
    CAST(cached AS VARCHAR) AS cached,
    decode(body_head, 'ignore') AS body_head,
    strftime(retry_at, '%Y-%m-%d %H:%M:%S') AS retry_at,
    strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM api_calls
