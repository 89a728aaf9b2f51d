"""Convert API responses to bronze rows."""

from pyspark.sql import DataFrame

from trendmill.feeds import SOURCE_LABEL, METADATA_KEY, Feed
from trendmill.functions.documents import item_count, get_json_field
from trendmill.functions.times import iso_text, run_id
from trendmill.operators.flatten import DOCUMENT, with_parsed_document


def build_bronze_rows(responses: DataFrame, feed: Feed) -> DataFrame:
    """Build one bronze row per successful, readable response of the feed, keeping duplicates.

    The payload keeps all its keys and gains its run's ingestion metadata, which replaces any
    existing ingestion metadata. It is stored as compact JSON with sorted keys. Numbers keep their
    value but not their formatting: an unquoted ``50.0`` becomes ``50``.
    """
    successes = responses.where(f"feed = '{feed.name}' AND status = 'success'")
    count_columns = [feed.count_column] if feed.count_column else []
    enriched = (
        with_parsed_document(successes)
        .where(f"{DOCUMENT} IS NOT NULL")
        .selectExpr(
            DOCUMENT,
            f"{run_id('started_at')} AS ingestion_id",
            "region",
            "started_at AS ingestion_timestamp",
            *(f"{item_count(DOCUMENT)} AS {name}" for name in count_columns),
            f"'{SOURCE_LABEL}' AS source",
        )
    )
    timestamp_expr = f"{iso_text('ingestion_timestamp')} AS ingestion_timestamp"
    metadata = f"struct({', '.join(['ingestion_id', 'region', 'source', timestamp_expr, *count_columns])})"
    document_map = get_json_field(DOCUMENT, "", "map<string, variant>")
    payload = (
        f"map_concat(map_filter({document_map}, (key, value) -> key <> '{METADATA_KEY}'),"
        f" map('{METADATA_KEY}', to_variant_object({metadata})))"
    )
    return enriched.selectExpr(
        "ingestion_id",
        "region",
        "ingestion_timestamp",
        f"to_json(to_variant_object({payload})) AS raw_json",
        *count_columns,
        "source",
    )
