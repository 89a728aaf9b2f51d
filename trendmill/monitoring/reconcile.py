"""Reconciliation checks between data layers and against the ingestion audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.feeds import CATEGORIES, FEEDS, VIDEOS
from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.casts import json_integer
from trendmill.functions.documents import get_json_field
from trendmill.operators.flatten import DOCUMENT, with_parsed_document
from trendmill.operators.screen import IS_VALID_ITEM, validate_items
from trendmill.plans.sync import marks
from trendmill.sources.tables import read_layer, read_payloads, read_table
from trendmill.storage import specs


def reconcile_bronze_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Return responses that are missing, surplus or altered in landing compared with bronze.

    Payloads are compared by SHA-256 digest to avoid shuffling them. Responses that are no longer
    in bronze are assumed to be archived.
    """
    response_keys = ["feed", "ingestion_id", "region"]
    columns = ("ingestion_id", "region", "unhex(sha2(raw_json, 256)) AS digest")
    bronze_tables = [specs.bronze(feed).name for feed in FEEDS]
    watermark_log_df = read_table(spark, tables, "sync_watermark")
    feed_watermarks_df = F.broadcast(
        marks(watermark_log_df.where(F.col("table_name").isin(bronze_tables)))
    )
    bronze_df = (
        read_layer(spark, tables, "bronze", *columns, "created_at")
        .join(
            feed_watermarks_df, F.expr("table_name = concat('bronze_', feed)"), "left"
        )
        .selectExpr(
            *response_keys,
            "digest",
            "true AS in_bronze",
            "coalesce(created_at, last_sync_time) <= last_sync_time AS due",
        )
    )
    landing_df = read_layer(
        spark, tables, "landing", *columns, "false AS in_bronze", "false AS due"
    )
    payload_counts_df = (
        bronze_df.union(landing_df)
        .groupBy(*response_keys, "digest")
        .agg(
            *aliased_exprs(
                known="any(in_bronze)",
                due="count_if(due)",
                landed="count_if(NOT in_bronze)",
            )
        )
    )
    verdict_expr = """CASE
        WHEN landed_rows < due_rows THEN 'missing'
        WHEN landed_rows > due_rows THEN 'surplus'
        WHEN altered_rows > 0 THEN 'altered'
    END AS verdict"""
    return (
        payload_counts_df.groupBy(*response_keys)
        .agg(
            *aliased_exprs(
                known="any(known)",
                due_rows="sum(due)",
                landed_rows="sum(landed)",
                altered_rows="sum(IF(known, 0, landed))",
            )
        )
        .selectExpr("*", verdict_expr)
        .where("known AND verdict IS NOT NULL")
        .drop("known")
    )


def reconcile_bronze_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Return videos that are missing or stale in silver compared with bronze.

    Once nothing is pending, these are rows that a sync missed or late-arriving data overwrote.
    """
    bronze_df = read_payloads(spark, tables, "bronze_videos")
    items_df = validate_items(bronze_df, VIDEOS, required=["song_id"])
    latest_df = (
        items_df.where(IS_VALID_ITEM)
        .groupBy("song_id")
        .agg(*aliased_exprs(bronze_time="max(ingestion_time)"))
    )
    silver_df = read_table(spark, tables, "silver_videos").selectExpr(
        "song_id", "ingestion_time AS silver_time", "true AS stored"
    )
    verdict_expr = """CASE
        WHEN stored IS NULL THEN 'missing'
        WHEN coalesce(silver_time < bronze_time, bronze_time IS NOT NULL) THEN 'stale'
    END AS verdict"""
    return (
        latest_df.join(silver_df, "song_id", "left")
        .selectExpr("song_id", "bronze_time", "silver_time", verdict_expr)
        .where("verdict IS NOT NULL")
    )


def reconcile_audit_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each run's latest audited load counts with the actual bronze row counts."""

    def extract_audit_count(key: str) -> str:
        return json_integer(get_json_field(DOCUMENT, key, "variant"))

    audit_df = with_parsed_document(
        read_table(spark, tables, "ingestion_audit"), "error_details"
    )
    audit_counts_df = audit_df.selectExpr(
        "started_at AS run_time",
        f"struct(id, {extract_audit_count('trending_loaded')} AS videos,"
        f" {extract_audit_count('categories_loaded')} AS categories) AS claim",
    )
    expected_df = audit_counts_df.groupBy("run_time").agg(
        *aliased_exprs(audit_rows="count(*)", claim="max(claim)")
    )
    actual_df = (
        read_layer(spark, tables, "bronze", "ingestion_timestamp AS run_time")
        .groupBy("run_time")
        .agg(
            *aliased_exprs(
                video_rows=f"count_if(feed = '{VIDEOS.name}')",
                category_rows=f"count_if(feed = '{CATEGORIES.name}')",
            )
        )
    )
    count_columns = ["audit_rows", "video_rows", "category_rows"]
    return (
        expected_df.join(actual_df, "run_time", "full")
        .fillna(0, count_columns)
        .selectExpr(
            "run_time",
            *count_columns,
            "claim.videos AS claimed_videos",
            "claim.categories AS claimed_categories",
            """CASE
                WHEN audit_rows = 0 THEN 'unaudited'
                WHEN claim.videos = video_rows AND claim.categories = category_rows THEN 'match'
                WHEN video_rows + category_rows = 0 THEN 'not_in_bronze'
                ELSE 'mismatch'
            END AS verdict""",
        )
    )
