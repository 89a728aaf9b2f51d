"""Monitoring reports on merge runs and the process log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions.times import seconds_between
from trendmill.operators.ordered import with_window_columns
from trendmill.operators.quantiles import exact_quantiles
from trendmill.operators.ranking import SortKey
from trendmill.sources.tables import read_table
from trendmill.streaming.process_log import IDLE_NOTE, RESULT_MESSAGE, ROWS_MERGED


def merge_runs(history_df: DataFrame, task_name: str) -> DataFrame:
    """Return the runs of a merge task, newest first, each with the date of its oldest input row."""
    runs_df = history_df.where(F.col("task_name") == task_name)
    ranked_df = with_window_columns(
        runs_df, [], [SortKey("log_id", descending=True)], running={"recency": "1"}
    )
    return ranked_df.selectExpr(
        "CAST(recency AS INT) AS recency",
        "task_name",
        "left(oldest_created, 10) AS delivery",
        "status",
        "input_rows",
        "rows_inserted",
        "rows_updated",
        "silver_rows",
        "error_message",
        "started_at",
    ).orderBy("recency")


def task_history(
    spark: SparkSession, tables: str, task_name: str = "merge_videos"
) -> DataFrame:
    """Return the merge runs that had input rows, newest first, including failures and their errors."""
    return merge_runs(read_table(spark, tables, "merge_history"), task_name)


def process_log_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full process log, newest first, with each call's duration and result message."""
    calls_df = read_table(spark, tables, "process_log").selectExpr(
        "log_id",
        "procedure_name",
        "status",
        "started_at",
        f"{seconds_between('started_at', 'completed_at')} AS seconds",
        f"{RESULT_MESSAGE} AS message",
    )
    newest_first = [
        SortKey("started_at", descending=True),
        SortKey("log_id", descending=True),
    ]
    ranked_df = with_window_columns(
        calls_df, [], newest_first, running={"recency": "1"}
    )
    return ranked_df.selectExpr("recency", *calls_df.columns).orderBy("recency")


def process_log_health(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize outcomes, unfinished calls, rows merged and durations per merge procedure and day."""
    calls_df = read_table(spark, tables, "process_log").selectExpr(
        "*",
        "CAST(started_at AS DATE) AS day",
        f"status = 'SUCCESS' AND NOT error_message <=> '{IDLE_NOTE}' AS merged",
    )
    duration_expr = (
        f"IF(merged, {seconds_between('started_at', 'completed_at')}, NULL) AS seconds"
    )
    return exact_quantiles(
        calls_df.selectExpr("*", duration_expr),
        ["procedure_name", "day"],
        "seconds",
        {"median_seconds": 0.5, "max_seconds": 1.0},
        sums={
            "calls": "1",
            "idle_calls": "IF(status = 'SUCCESS' AND NOT merged, 1, 0)",
            "merged_calls": "IF(merged, 1, 0)",
            "failed_calls": "IF(status = 'FAILED', 1, 0)",
            "open_calls": "IF(status = 'RUNNING', 1, 0)",
            "rows_merged": f"IF(merged, {ROWS_MERGED}, 0)",
        },
    )
