"""The end-to-end pipeline: ingest, sync and refine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendmill.analytics.catalog import join_categories
from trendmill.feeds import CATEGORIES, VIDEOS
from trendmill.plans.ingest import IngestJob, audit_summary
from trendmill.plans.refine import RefreshReport, refresh
from trendmill.plans.sync import Sync, SyncReport
from trendmill.runtime import Clock, utc_now
from trendmill.sources.api import RecordedApi, VideoApi
from trendmill.sources.extracts import WarehouseSource
from trendmill.sources.tables import read_table
from trendmill.storage.warehouse import Warehouse
from trendmill.streaming.merge import MergeRule


@dataclass(frozen=True)
class FlowReport:
    """The results of each pipeline stage."""

    audit: DataFrame
    sync: SyncReport
    refresh: RefreshReport

    @property
    def failures(self) -> list:
        return [*self.sync.failures, *self.refresh.failures]

    def summary(self) -> dict:
        return {
            "ingest": audit_summary(self.audit),
            "sync": self.sync.summary(),
            "refine": self.refresh.summary(),
        }


def run_flow(
    warehouse: Warehouse,
    api: VideoApi,
    runs: DataFrame,
    rule: MergeRule | None = None,
    backdate: bool = False,
) -> FlowReport:
    """Process ``runs`` from the API through to silver.

    Each stage reads the previous stage's stored output and checkpoints its own progress, so
    repeating the call resumes an interrupted pipeline.
    """
    audit = IngestJob(warehouse, api, backdate).run(runs)
    sync_report = Sync(warehouse, WarehouseSource(warehouse)).run()
    return FlowReport(audit, sync_report, refresh(warehouse, rule))


def ingest_to_silver(
    spark: SparkSession, tables: str, clock: Clock = utc_now
) -> DataFrame:
    """Process the backlog of every stage in a sandbox and return the current videos."""
    warehouse = Warehouse.sandbox(spark, tables, clock)
    api = RecordedApi(read_table(spark, tables, "api_responses"))
    report = run_flow(
        warehouse, api, read_table(spark, tables, "run_settings"), backdate=True
    )
    if report.failures:
        raise RuntimeError(f"The flow did not reach silver: {report.failures}")
    videos = warehouse.silver(VIDEOS).read()
    categories = warehouse.silver(CATEGORIES).read()
    return join_categories(videos, categories).selectExpr(
        "song_id",
        "ingestion_id",
        "region",
        "title",
        "song_view_count",
        "ingestion_time",
        "category_title",
    )
