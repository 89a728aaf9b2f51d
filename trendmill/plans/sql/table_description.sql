-- The columns of a table with their types, and how full each is.
SELECT
    '{{it}}' AS table_name,
    name AS column_name,
    cid + 1 AS position,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
    (SELECT count(*) FROM {{it}}) AS row_count,
    filled_count
FROM pragma_table_info('{{it}}')
JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM {{it}}) ON COLUMNS(*) INTO NAME name VALUE filled_count
) USING (name)
