"""Reports on the sync watermark table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.aggregates import aliased_exprs, total
from trendmill.functions.times import iso_text, time_bucket_start, timestamp_literal
from trendmill.operators.ordered import with_window_columns
from trendmill.operators.ranking import SortKey, first_per_key
from trendmill.operators.salted import salted_join
from trendmill.plans.sync import DEFAULT_TABLES, marks, table_names
from trendmill.runtime import create_metadata_df, utc_now
from trendmill.sources.tables import read_table

SYNC_INTERVAL_HOURS = 12


def last_watermarks(
    spark: SparkSession,
    tables: str,
    requested_tables: str = f"{DEFAULT_TABLES},ingestion_audit,api_calls",
    next_mark: datetime | None = None,
) -> DataFrame:
    """Return the watermark and next sync mode (full or incremental) per known or requested table.

    ``next_mark`` is the upper bound of the planned sync and defaults to the current time.
    """
    requested_rows = [{"table_name": name} for name in table_names(requested_tables)]
    watermarks = read_table(spark, tables, "sync_watermark").unionByName(
        create_metadata_df(spark, requested_rows, {"table_name": "string"}),
        allowMissingColumns=True,
    )
    return marks(watermarks).selectExpr(
        "table_name",
        "last_sync_time",
        f"{iso_text('last_sync_time')} AS last_sync_text",
        "IF(last_sync_time IS NULL, 'full', 'incremental') AS sync_mode",
        f"{timestamp_literal(next_mark or utc_now())} AS current_sync_time",
    )


def recent_watermarks(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most recently updated watermark rows, ranked newest first."""
    newest_first = [
        SortKey("updated_at", descending=True),
        SortKey("id", descending=True),
    ]
    order_by_sql = ", ".join(key.sql() for key in newest_first)
    return (
        read_table(spark, tables, "sync_watermark")
        .orderBy(*(key.sort_column() for key in newest_first))
        .limit(count)
        # The unpartitioned window is safe because it runs after the limit.
        .selectExpr(
            f"row_number() OVER (ORDER BY {order_by_sql}) AS recency",
            "id",
            "table_name",
            "last_sync_time",
            "current_sync_time",
            "records_synced",
            "status",
        )
    )


def sync_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count tables and records per 12-hour sync interval, using each table's latest attempt."""
    attempts = read_table(spark, tables, "sync_watermark").selectExpr(
        "*",
        f"{time_bucket_start('current_sync_time', SYNC_INTERVAL_HOURS)} AS round_start",
    )
    latest_attempts = first_per_key(
        attempts, ["round_start", "table_name"], [SortKey("id", descending=True)]
    )
    return latest_attempts.groupBy("round_start").agg(
        *aliased_exprs(
            total_tables="count(*)",
            successful_tables="count_if(status = 'SUCCESS')",
            failed_tables="count_if(NOT status <=> 'SUCCESS')",
            total_records=total("records_synced"),
        )
    )


def watermark_chain_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find successful syncs that did not start at the previous sync's watermark.

    A ``gap`` means rows were skipped, a ``reload`` or ``overlap`` means rows were copied again,
    and a ``repeat`` means the sync was recorded twice.
    """
    successes = read_table(spark, tables, "sync_watermark").where("status = 'SUCCESS'")
    join_keys = ["table_name", "current_sync_time"]
    expected_watermarks = with_window_columns(
        successes.groupBy(*join_keys).agg(*aliased_exprs(first_id="min(id)")),
        ["table_name"],
        [SortKey("current_sync_time")],
        previous={"expected_mark": "current_sync_time"},
    )
    problem_expr = """CASE
        WHEN id > first_id THEN 'repeat'
        WHEN expected_mark IS NULL THEN NULL
        WHEN last_sync_time IS NULL THEN 'reload'
        WHEN last_sync_time < expected_mark THEN 'overlap'
        WHEN last_sync_time > expected_mark THEN 'gap'
    END AS problem"""
    return (
        salted_join(successes, expected_watermarks, join_keys, "id")
        .selectExpr(
            "id",
            "table_name",
            "last_sync_time",
            "current_sync_time",
            "expected_mark",
            problem_expr,
        )
        .where("problem IS NOT NULL")
    )


def sync_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each table's streaks of failed sync attempts, with the recovery time of each."""
    attempts = read_table(spark, tables, "sync_watermark").selectExpr(
        "id",
        "table_name",
        "current_sync_time AS time",
        "error_message",
        "NOT status <=> 'SUCCESS' AS failed",
    )
    # Gaps and islands: a newest-first running success count groups a streak with its recovery.
    streaks = with_window_columns(
        attempts,
        ["table_name"],
        [SortKey("time", descending=True), SortKey("id", descending=True)],
        running={"streak": "IF(failed, 0, 1)"},
    )
    return (
        streaks.groupBy("table_name", "streak")
        .agg(
            *aliased_exprs(
                opening="min(struct(time, id)) FILTER (WHERE failed)",
                closing="max(struct(time, id, error_message)) FILTER (WHERE failed)",
                attempts="count_if(failed)",
                recovered_at="max(time) FILTER (WHERE NOT failed)",
            )
        )
        .where("attempts > 0")
        .selectExpr(
            "opening.id AS first_id",
            "table_name",
            "opening.time AS first_failed",
            "closing.time AS last_failed",
            "attempts",
            "closing.error_message AS last_error",
            "recovered_at",
        )
    )
