-- The rows of a table, with each readable payload as canonical JSON.
-- A repeated key is lost on the way through a variant, which gives it away.
SELECT
    * EXCLUDE (parsed),
    CASE WHEN json_type(parsed) = 'OBJECT'
        AND len(json_extract(parsed, '$..*')) = len(json_extract(parsed::VARIANT::JSON, '$..*'))
    THEN CAST(json_normalize(parsed) AS JSON) END AS doc
FROM (SELECT *, row_number() OVER () AS row_id, try_cast(raw_json AS JSON) AS parsed FROM {{it}})
