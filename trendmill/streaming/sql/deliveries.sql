-- The daily deliveries of a landing table, numbered in order of arrival.
SELECT left(created_at, 10) AS delivery, count(*) AS input_rows,
    count(*) FILTER (doc IS NULL) AS unreadable,
    CAST(row_number() OVER (ORDER BY delivery NULLS FIRST) AS INTEGER) AS call_no
FROM {{documents {{it}}}}
GROUP BY delivery
