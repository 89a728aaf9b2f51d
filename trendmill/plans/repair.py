"""Repair: rewrite landing payloads that an older sync stored as Python literal text."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.feeds import FEEDS, METADATA_KEY, VIDEOS, Feed
from trendmill.functions.casts import utc_time
from trendmill.functions.documents import get_json_field
from trendmill.functions.literals import repaired_json
from trendmill.functions.times import second_text
from trendmill.operators.flatten import (
    DOCUMENT,
    with_parsed_document,
    with_repaired_json,
)
from trendmill.runtime import cached, run_in_parallel, spread
from trendmill.storage import specs
from trendmill.storage.specs import ColumnSpec, TableSpec
from trendmill.storage.warehouse import Warehouse
from trendmill.streaming.merge import SilverMerge, replay_metadata

LINEAGE_COLUMNS = ("ingestion_id", "region", "created_at")


def repaired_landing_spec(feed: Feed) -> TableSpec:
    """Return the spec for a copy of the feed's landing table in which every payload is JSON."""
    landing = specs.feed_landing(feed)
    return replace(
        landing,
        name=f"repaired_{feed.name}",
        comment=f"The usable rows of {landing.name}, all with JSON payloads",
        columns=(*landing.columns, ColumnSpec("state", internal=True)),
    )


def repair_landing(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Update the feed's repaired landing table and return the rows that needed repair.

    Readable payloads are copied unchanged, Python literals are converted to JSON, and the rest are
    quarantined. A rerun processes only the landing rows added since the previous run.
    """
    landing = warehouse.landing(feed)
    repaired = warehouse.table(repaired_landing_spec(feed))
    quarantine = warehouse.table(specs.quarantine(f"unusable_{feed.name}"))

    # The quarantine table records the commit range of an interrupted run; finish that range first.
    for end_commit in sorted({quarantine.reached("landing"), landing.head().number}):
        repaired_head = repaired.head()
        quarantine_head = quarantine.head()
        if commits := range(repaired_head.notes.get("landing", -1) + 1, end_commit + 1):
            with cached(
                _classify_payloads(spread(landing.written(commits)))
            ) as classified:
                if end_commit > quarantine_head.notes.get("landing", -1):
                    quarantine.append(
                        _unusable_payloads(classified, feed),
                        {"landing": end_commit},
                        quarantine_head,
                    )
                repaired.append(
                    classified.where("state <> 'unusable'"),
                    {"landing": end_commit},
                    repaired_head,
                )

    repaired_rows = repaired.read(internal=True).where("state = 'repaired'")
    return repaired_rows.selectExpr(
        f"'{feed.name}' AS feed", *LINEAGE_COLUMNS, "state", "raw_json AS repaired_json"
    ).union(
        quarantine.read().selectExpr("feed", *LINEAGE_COLUMNS, "'unusable'", "NULL")
    )


def requeue_repairable(merge: SilverMerge) -> int:
    """Requeue repairable payloads from quarantine to landing and return the row count.

    Each payload is requeued once. They are older than much of silver by now, so they are marked as
    a replay, which prevents any merge from overwriting newer data with them.
    """
    landing = merge.landing
    quarantine = merge.quarantine
    head = landing.head()
    new_commits = landing.unseen_commits(quarantine)
    unreadable = spread(
        quarantine.written(new_commits).where("reason = 'unreadable_payload'")
    )
    repaired = with_parsed_document(
        unreadable.withColumn("raw_json", repaired_json(F.col("raw_record")))
    )
    run_time = utc_time(
        get_json_field(DOCUMENT, f"{METADATA_KEY}.ingestion_timestamp", "string")
    )
    rows = repaired.where(f"{DOCUMENT} IS NOT NULL").selectExpr(
        *LINEAGE_COLUMNS, f"{second_text(run_time)} AS ingestion_timestamp", "raw_json"
    )
    commit_metadata = {
        quarantine.spec.name: new_commits.stop - 1,
        **replay_metadata(head),
    }
    return landing.append_if_any(rows, commit_metadata, head)


def _classify_payloads(rows: DataFrame) -> DataFrame:
    state = (
        f"CASE WHEN {DOCUMENT} IS NOT NULL THEN 'readable'"
        " WHEN repaired_json IS NOT NULL THEN 'repaired' ELSE 'unusable' END"
    )
    return (
        with_repaired_json(with_parsed_document(rows))
        .withColumns(
            {
                "state": F.expr(state),
                "raw_json": F.coalesce("repaired_json", "raw_json"),
            }
        )
        .drop(DOCUMENT, "repaired_json")
    )


def _unusable_payloads(classified: DataFrame, feed: Feed) -> DataFrame:
    return classified.where("state = 'unusable'").selectExpr(
        f"'{feed.name}' AS feed",
        *LINEAGE_COLUMNS,
        "'unreadable_payload' AS reason",
        "raw_json AS raw_record",
    )


def repair_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Repair both landing tables in a sandbox; return one row per originally unreadable payload."""
    warehouse = Warehouse.sandbox(spark, tables)
    return reduce(
        DataFrame.union,
        run_in_parallel(spark, lambda feed: repair_landing(warehouse, feed), FEEDS),
    )


def requeue_quarantined(spark: SparkSession, tables: str) -> DataFrame:
    """Merge videos in a sandbox, requeue and merge repairable payloads, and return silver."""
    merge = SilverMerge(Warehouse.sandbox(spark, tables), VIDEOS)
    merge.call().require_success()
    requeue_repairable(merge)
    merge.call().require_success()
    return merge.silver.read()
