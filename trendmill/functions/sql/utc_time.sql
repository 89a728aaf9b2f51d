-- A real ISO 8601 time, moved to UTC.
CASE WHEN regexp_full_match(
    {{it}}, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
) THEN
    try_cast(regexp_replace({{it}}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    - CASE substr({{it}}, -6, 1)
        WHEN '+' THEN CAST(right({{it}}, 5) || ':00' AS INTERVAL)
        WHEN '-' THEN -CAST(right({{it}}, 5) || ':00' AS INTERVAL)
        ELSE INTERVAL 0 MINUTES
    END
END
