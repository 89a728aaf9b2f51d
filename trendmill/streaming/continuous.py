"""Sandbox runs of the silver merge, with the landing table replayed in incremental batches."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import CATEGORIES, FEEDS, VIDEOS, Feed
from trendmill.monitoring.merges import merge_runs
from trendmill.runtime import create_metadata_df, run_in_parallel
from trendmill.sources.tables import read_table
from trendmill.storage import specs
from trendmill.storage.warehouse import Warehouse
from trendmill.streaming.merge import MergeRule, SilverMerge
from trendmill.streaming.replay import CREATION_DAY, replay_landing

CALL_COLUMNS = {
    "feed": "string",
    "call_no": "int",
    "delivery": "string",
    "status": "string",
    "pending_rows": "bigint",
    "silver_rows": "bigint",
}


def continuous_merge_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Return silver videos after merging the landing rows in daily batches."""
    return _replay_merge(spark, tables, VIDEOS).silver.read()


def continuous_merge_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Return silver categories after merging the landing rows in daily batches."""
    return _replay_merge(spark, tables, CATEGORIES).silver.read()


def merge_if_newer(spark: SparkSession, tables: str, deliveries: int = 2) -> DataFrame:
    """Return silver videos after merging out-of-order batches, applying only newer rows."""
    batch_expr = f"pmod(hash(ingestion_id, region, created_at), {deliveries})"
    return _replay_merge(
        spark, tables, VIDEOS, MergeRule(only_if_newer=True), batch_expr
    ).silver.read()


def trigger_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the run history of the continuous video merge, one row per daily batch."""
    merge = _replay_merge(spark, tables, VIDEOS)
    return merge_runs(merge.history.read(), merge.name).drop(
        "silver_rows", "error_message"
    )


def refine_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Run a strict merge after each daily batch to show where bad records block each feed."""
    landing_tables = [specs.feed_landing(feed).name for feed in FEEDS]
    warehouse = Warehouse.sandbox(spark, tables, without=landing_tables)

    def run_strict_merges(feed: Feed) -> list[dict]:
        merge = SilverMerge(warehouse, feed, MergeRule(strict=True))
        return _run_daily_merges(
            merge, read_table(spark, tables, merge.landing.spec.name)
        )

    runs = chain.from_iterable(run_in_parallel(spark, run_strict_merges, FEEDS))
    return create_metadata_df(spark, list(runs), CALL_COLUMNS)


def _run_daily_merges(merge: SilverMerge, landing_df: DataFrame) -> list[dict]:
    runs, silver_count = [], None
    for commit in merge.landing.append_in_turn(landing_df, CREATION_DAY):
        pending_stats_df = merge.pending().selectExpr(
            f"max({CREATION_DAY}) AS delivery", "count(*) AS pending_rows"
        )
        run_info = {
            "feed": merge.feed.name,
            "call_no": commit.number,
            **pending_stats_df.first().asDict(),
        }
        status = merge.call().status
        if status == "SUCCESS" or silver_count is None:
            silver_count = merge.silver.read().count()
        runs.append({**run_info, "status": status, "silver_rows": silver_count})
    return runs


def _replay_merge(
    spark: SparkSession,
    tables: str,
    feed: Feed,
    rule: MergeRule | None = None,
    batch_expr: str = CREATION_DAY,
) -> SilverMerge:
    landing_table = specs.feed_landing(feed).name
    merge = SilverMerge(
        Warehouse.sandbox(spark, tables, without=[landing_table]), feed, rule
    )
    replay_landing(merge, read_table(spark, tables, landing_table), batch_expr)
    return merge
