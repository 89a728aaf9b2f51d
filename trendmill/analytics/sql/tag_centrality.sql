WITH RECURSIVE uses AS MATERIALIZED {{tag_uses}},
edges AS (
    SELECT a.tag, b.tag AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.tag) AS share
    FROM uses AS a JOIN uses AS b USING (video)
    WHERE a.tag <> b.tag
    GROUP BY a.tag, b.tag
),
tags AS (SELECT tag, count(*) AS neighbours FROM edges GROUP BY tag),
scores AS (
    SELECT 0 AS iteration, tag, 1 / count(*) OVER () AS score FROM tags
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / (SELECT count(*) FROM tags) + 0.85 * sum(score * share)
    FROM scores JOIN edges USING (tag)
    WHERE iteration < 20
    GROUP BY iteration, neighbour
)
SELECT tag, neighbours, score FROM tags JOIN scores USING (tag) WHERE iteration = 20
