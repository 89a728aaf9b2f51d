WITH bronze AS {{bronze_rows}}
SELECT feed, replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path,
    CASE WHEN node.type = 'VARCHAR' THEN 'string'
        WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node.type) END AS json_type,
    count(*) AS occurrences, count(DISTINCT row_id) AS payloads,
    min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM {{documents bronze}}, json_tree(doc) AS node
WHERE node.parent IS NOT NULL
GROUP BY ALL
