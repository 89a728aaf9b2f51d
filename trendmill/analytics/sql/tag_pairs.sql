WITH uses AS MATERIALIZED (
    SELECT video, tag, count(*) OVER (PARTITION BY tag) AS total FROM {{tag_uses}}
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos, a.total AS videos_a, b.total AS videos_b,
    count(*) * (SELECT count(DISTINCT video) FROM uses) / (a.total * b.total) AS lift
FROM uses AS a JOIN uses AS b USING (video)
WHERE a.tag < b.tag
GROUP BY a.tag, b.tag, a.total, b.total
HAVING videos >= 2
