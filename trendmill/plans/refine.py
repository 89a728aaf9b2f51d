"""Refine: merge pending landing rows into silver, rebuild silver, or preview a merge."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import CATEGORIES, FEEDS, VIDEOS, Feed
from trendmill.operators.merge import LATEST_FIRST, join_stored, changed_columns
from trendmill.operators.ranking import first_per_key
from trendmill.operators.screen import (
    IS_ITEM,
    IS_VALID_ITEM,
    to_silver_rows,
    rejected_rows,
    validate_items,
)
from trendmill.runtime import (
    create_metadata_df,
    run_in_parallel,
    log,
    materialize,
    spread,
)
from trendmill.sources.tables import read_payloads
from trendmill.storage import specs
from trendmill.storage.warehouse import Warehouse
from trendmill.streaming.merge import MergeRule, SilverMerge
from trendmill.streaming.process_log import ProcessLogEntry

REFRESH_COLUMNS = {
    "call_no": "int",
    "procedure_name": "string",
    "log_id": "bigint",
    "status": "string",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "error_message": "string",
    "message": "string",
}


@dataclass(frozen=True)
class RefreshReport:
    """The outcome of each feed's merge and the time the last one finished."""

    calls: tuple[ProcessLogEntry, ...]
    completed_at: datetime

    @property
    def failures(self) -> list[ProcessLogEntry]:
        return [entry for entry in self.calls if entry.status != "SUCCESS"]

    def summary(self) -> dict:
        return {
            "status": "COMPLETED_WITH_FAILURES" if self.failures else "COMPLETED",
            "completed_at": self.completed_at.isoformat(),
            "procedures": {entry.procedure_name: entry.message for entry in self.calls},
        }


def refresh(warehouse: Warehouse, rule: MergeRule | None = None) -> RefreshReport:
    """Run the merges for all feeds in parallel. A failed merge does not stop the others."""
    merges = [SilverMerge(warehouse, feed, rule) for feed in FEEDS]
    log_entries = run_in_parallel(warehouse.spark, SilverMerge.call, merges)
    report = RefreshReport(tuple(log_entries), warehouse.clock())
    log.info("Refresh of silver: %s", report.summary())
    return report


def latest_items(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid item per id in bronze or landing rows, with its ``position``."""
    valid_items = validate_items(payloads, feed).where(IS_VALID_ITEM)
    return to_silver_rows(first_per_key(valid_items, [feed.key], LATEST_FIRST), feed)


def rebuild(warehouse: Warehouse, feed: Feed) -> int:
    """Overwrite silver with the latest state from the full bronze history; return the row count."""
    history = spread(warehouse.bronze(feed).read())
    return warehouse.silver(feed).replace(latest_items(history, feed)).rows


def pending_changes(merge: SilverMerge, **compared_columns: str) -> DataFrame:
    """Preview how a default merge of the pending rows would change each id, without applying it.

    Each keyword argument names a column whose before and after values are returned as
    ``old_<keyword>`` and ``new_<keyword>``. ``goes_back`` flags stale rows that would overwrite
    newer data.
    """
    feed = merge.feed
    incoming = materialize(latest_items(spread(merge.pending()), feed), "winners")
    changed = changed_columns([name for name in feed.columns if name != feed.key])
    diff_columns = {"time": "ingestion_time", **compared_columns}
    return join_stored(incoming, merge.silver.read(), [feed.key]).selectExpr(
        f"new.{feed.key}",
        f"CASE WHEN old._stored IS NULL THEN 'insert' WHEN {changed} = '' THEN 'unchanged'"
        " ELSE 'update' END AS action",
        f"IF(old._stored, nullif({changed}, ''), NULL) AS changed_columns",
        *(
            f"{side}.{diff_columns[label]} AS {side}_{label}"
            for label in diff_columns
            for side in ("old", "new")
        ),
        "coalesce(new.ingestion_time < old.ingestion_time, false) AS goes_back",
    )


def keyed_merge(warehouse: Warehouse, feed: Feed, key: tuple[str, ...]) -> SilverMerge:
    """Create a merge on a finer-grained key, seeded with the silver rows that have no null keys."""
    merge = SilverMerge(warehouse, feed, MergeRule(key=key))
    if not merge.silver.head().number:
        merge.silver.replace(
            warehouse.silver(feed).read(internal=True).dropna(subset=list(key))
        )
    return merge


def refine_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all pending video rows in a sandbox and return silver."""
    return _run_merge(SilverMerge(Warehouse.sandbox(spark, tables), VIDEOS))


def refine_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all pending category rows in a sandbox and return silver."""
    return _run_merge(SilverMerge(Warehouse.sandbox(spark, tables), CATEGORIES))


def refine_with_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Like `refine_videos`, but payloads stored as Python literal text are merged too."""
    return _run_merge(
        SilverMerge(Warehouse.sandbox(spark, tables), VIDEOS, MergeRule(repair=True))
    )


def refine_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Like `refine_videos`, but silver keeps the latest state per video and region."""
    return _run_merge(
        keyed_merge(Warehouse.sandbox(spark, tables), VIDEOS, ("song_id", "region"))
    )


def _run_merge(merge: SilverMerge) -> DataFrame:
    merge.call().require_success()
    return merge.silver.read()


def refresh_silver(spark: SparkSession, tables: str, calls: int = 2) -> DataFrame:
    """Refresh both silver tables in a sandbox, then repeat to confirm that nothing is pending."""
    warehouse = Warehouse.sandbox(spark, tables)
    outcomes = [
        {**asdict(entry), "call_no": call_no, "message": entry.message}
        for call_no in range(1, calls + 1)
        for entry in refresh(warehouse).calls
    ]
    return create_metadata_df(spark, outcomes, REFRESH_COLUMNS)


def rebuild_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild silver videos from bronze in a sandbox and return the new table."""
    warehouse = Warehouse.sandbox(spark, tables)
    rebuild(warehouse, VIDEOS)
    return warehouse.silver(VIDEOS).read()


def flatten_video_items(spark: SparkSession, tables: str) -> DataFrame:
    """Return every video item in landing as a typed row, without deduplication."""
    return _flatten_landing(spark, tables, VIDEOS)


def flatten_category_items(spark: SparkSession, tables: str) -> DataFrame:
    """Return every category item in landing as a typed row, without deduplication."""
    return _flatten_landing(spark, tables, CATEGORIES)


def _flatten_landing(spark: SparkSession, tables: str, feed: Feed) -> DataFrame:
    items = validate_items(_read_landing(spark, tables, feed), feed).where(IS_ITEM)
    return to_silver_rows(items, feed, "set_aside AS has_bad_value")


def rejected_records(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine and return every landing payload and value that would fail a strict merge."""
    quarantine = Warehouse.sandbox(spark).table(specs.quarantine("rejected_records"))

    def get_rejections(feed: Feed) -> DataFrame:
        validated = validate_items(
            _read_landing(spark, tables, feed), feed, ["created_at"]
        )
        return rejected_rows(validated, feed).selectExpr(*quarantine.spec.names())

    quarantine.append(
        reduce(DataFrame.union, map(get_rejections, FEEDS)).hint("rebalance")
    )
    return quarantine.read().drop("raw_record")


def merge_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Preview how merging the landing rows would change each video, without applying the merge."""
    merge = SilverMerge(Warehouse.sandbox(spark, tables), VIDEOS)
    return pending_changes(merge, views="song_view_count")


def _read_landing(spark: SparkSession, tables: str, feed: Feed) -> DataFrame:
    return read_payloads(spark, tables, specs.feed_landing(feed).name)
