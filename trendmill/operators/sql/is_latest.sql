-- Whether an item wins a merge among those with the same values of the given columns.
row_number() OVER (
    PARTITION BY {{it}}
    ORDER BY ingestion_time DESC NULLS FIRST, region, ingestion_id DESC, position, search_etag
) = 1
