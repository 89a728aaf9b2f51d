"""Data quality checks and profiling for bronze payloads and silver tables."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import METADATA_KEY
from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.casts import utc_time
from trendmill.functions.documents import get_json_field
from trendmill.operators.flatten import DOCUMENT, with_parsed_document
from trendmill.operators.json_paths import path_profile
from trendmill.runtime import create_metadata_df, spread
from trendmill.sources.tables import read_layer, read_payloads, read_table

# Failure conditions for a parsed payload, based on its item ``ids`` and ingestion metadata (``stamp``).
PAYLOAD_RULES = {
    "no_items": "array_size(ids) = 0",
    "count_mismatch": "NOT video_count <=> array_size(ids)",
    "no_stamp": "stamp IS NULL",
    "stamp_mismatch": (
        "stamp IS NOT NULL AND NOT (stamp.ingestion_id <=> ingestion_id AND stamp.region <=> region"
        f" AND {utc_time('stamp.ingestion_timestamp')} <=> ingestion_timestamp)"
    ),
    "missing_id": "array_size(array_compact(ids)) < array_size(ids)",
    "repeated_id": "array_distinct(array_compact(ids)) <> array_compact(ids)",
}


def validate_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Validate bronze video rows against their payload and metadata, returning one row per violation."""
    metadata_schema = (
        "struct<ingestion_id: string, region: string, ingestion_timestamp: string>"
    )
    envelopes_df = with_parsed_document(
        read_payloads(spark, tables, "bronze_videos")
    ).selectExpr(
        "*",
        f"coalesce({get_json_field(DOCUMENT, 'items', 'array<struct<id: string>>')}.id, array()) AS ids",
        f"{get_json_field(DOCUMENT, METADATA_KEY, metadata_schema)} AS stamp",
        f"{DOCUMENT} IS NOT NULL AS readable",
    )
    rules = {
        "no_created_at": "created_at IS NULL",
        "unreadable": "NOT readable",
        **{
            name: f"readable AND ({condition})"
            for name, condition in PAYLOAD_RULES.items()
        },
    }
    violations_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return envelopes_df.selectExpr(
        "ingestion_id",
        "region",
        "ingestion_timestamp",
        f"explode(array({violations_sql})) AS rule",
    ).where("rule IS NOT NULL")


def payload_schema_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the JSON paths and types in bronze, and when each was seen, to detect API schema drift."""
    payloads_df = spread(
        read_layer(spark, tables, "bronze", "ingestion_timestamp", "raw_json")
    )
    return path_profile(payloads_df, "feed", "ingestion_timestamp")


def column_profile(df: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and string lengths for every column in one scan."""
    stack_args = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in df.columns)
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)", "1 AS weight"
    )
    # Zero-weight placeholders ensure every column gets an output row, even if the table is empty.
    placeholders_df = create_metadata_df(
        df.sparkSession,
        [{"column_name": name, "value": None, "weight": 0} for name in df.columns],
        dict(unpivoted_df.dtypes),
    )
    string_columns = ", ".join(
        f"'{name}'" for name, data_type in df.dtypes if data_type == "string"
    )
    is_string = f"array_contains(array({string_columns}), column_name)"
    return (
        unpivoted_df.union(placeholders_df)
        .groupBy("column_name", "value")
        .agg(*aliased_exprs(cells="sum(weight)"))
        .groupBy("column_name")
        .agg(
            *aliased_exprs(
                row_count="sum(cells)",
                null_count="sum(IF(value IS NULL, cells, 0))",
                distinct_count="count(value)",
                empty_count=f"IF({is_string}, sum(IF(value = '', cells, 0)), NULL)",
                max_length=f"IF({is_string}, max(length(value)), NULL)",
            )
        )
    )


def silver_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the `column_profile` of the silver videos table."""
    return column_profile(read_table(spark, tables, "silver_videos"))
