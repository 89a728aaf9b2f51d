"""Ingest: fetch every feed for the regions of each run, load bronze and audit the run."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import CATEGORIES, DEFAULT_REGIONS, FEEDS, VIDEOS, Feed
from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.documents import item_count, get_json_field
from trendmill.functions.text import split_list, storable_error
from trendmill.functions.times import run_id, timestamp_literal
from trendmill.operators.flatten import DOCUMENT, with_parsed_document
from trendmill.operators.stamp import build_bronze_rows
from trendmill.plans.sync import DEFAULT_TABLES
from trendmill.runtime import create_metadata_df, run_in_parallel, log
from trendmill.sources.api import REQUEST_COLUMNS, LiveApi, RecordedApi, VideoApi
from trendmill.sources.tables import read_payloads, read_table
from trendmill.storage import specs
from trendmill.storage.tables import AppendTable
from trendmill.storage.warehouse import Warehouse

REGIONS = split_list(f"coalesce(region_list, '{DEFAULT_REGIONS}')", upper_case=True)
TABLE_LIST_EXPR = split_list(f"coalesce(table_list, '{DEFAULT_TABLES}')")
# Commit metadata key for the last batch of runs appended to a table.
INGEST_BATCH_KEY = "ingest_batch"


def single_run(
    spark: SparkSession, started_at: datetime, regions: str | None = None
) -> DataFrame:
    """Build the `IngestJob.run` input for one run over a comma-separated list of regions."""
    run = {"started_at": started_at, "region_list": regions}
    return create_metadata_df(
        spark, [run], {"started_at": specs.TIME, "region_list": "string"}
    )


def plan_requests(runs: DataFrame) -> DataFrame:
    """Build one request per run, feed and region in the run's normalized ``region_list``."""
    feed_names = ", ".join(f"'{feed.name}'" for feed in FEEDS)
    return runs.selectExpr("started_at", f"explode({REGIONS}) AS region").selectExpr(
        "started_at", f"explode(array({feed_names})) AS feed", "region"
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify API responses as successful or failed, redacting API keys from errors.

    A success requires a readable payload. An HTTP error keeps the ``reason`` and ``message`` from
    its body. If the body is not in the API's error format, the whole body becomes the message.
    """
    succeeded = f"status = 'success' AND {DOCUMENT} IS NOT NULL"
    reason = get_json_field(DOCUMENT, "error.errors[0].reason", "string")
    message = (
        f"coalesce({get_json_field(DOCUMENT, 'error.message', 'string')}, raw_json)"
    )
    http_error = f"concat_ws(': ', error, {reason}, nullif({message}, ''))"
    error = f"IF(http_status IS NULL, error, {http_error})"
    return with_parsed_document(responses).selectExpr(
        *REQUEST_COLUMNS,
        f"IF({succeeded}, 'success', 'failed') AS status",
        f"IF({succeeded}, {item_count(DOCUMENT)}, NULL) AS item_count",
        f"CASE WHEN {succeeded} THEN NULL WHEN status = 'success' THEN 'unreadable payload'"
        f" ELSE {storable_error(error)} END AS error",
        "IF(status = 'success', raw_json, NULL) AS raw_json",
        "http_status",
        f"IF(http_status IS NULL, NULL, {storable_error(reason)}) AS reason",
        f"IF(http_status IS NULL, NULL, {storable_error(message)}) AS message",
    )


def build_audit_rows(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build one audit row per run, even with no regions. Only video fetches affect its status."""
    fetches = runs.select("started_at").unionByName(
        outcomes.select("started_at", "feed", "status"), allowMissingColumns=True
    )
    counts = fetches.groupBy("started_at").agg(
        *aliased_exprs(
            loaded=f"count_if(feed = '{VIDEOS.name}' AND status = 'success')",
            failed=f"count_if(feed = '{VIDEOS.name}' AND status <> 'success')",
            categories=f"count_if(feed = '{CATEGORIES.name}' AND status = 'success')",
        )
    )
    return counts.selectExpr(
        f"{run_id('started_at')} AS ingestion_id",
        "started_at",
        "loaded + failed AS total_regions",
        "loaded AS success_count",
        "failed AS failed_count",
        "IF(failed > 0, 'PARTIAL_SUCCESS', 'SUCCESS') AS status",
        "to_json(struct(loaded AS trending_loaded, categories AS categories_loaded,"
        " failed AS failed_regions)) AS error_details",
    )


def audit_summary(audit: DataFrame) -> dict[str, int]:
    """Return the total runs, loaded regions and failed regions in the given audit rows."""
    totals = audit.selectExpr(
        "count(*) AS runs",
        "coalesce(sum(success_count), 0) AS loaded_regions",
        "coalesce(sum(failed_count), 0) AS failed_regions",
    )
    return totals.first().asDict()


class IngestJob:
    """A resumable job that ingests API responses into a warehouse.

    Runs are accepted in batches, and each later stage commits the completed batch id together
    with its rows. After an interruption at any point, the next call runs only the unfinished
    stages, so nothing is fetched or loaded twice.

    With ``backdate``, a bronze row's ``created_at`` is its run's start time rather than the current
    time. This suits recorded runs, as long as no sync watermark has advanced past them.
    """

    def __init__(
        self, warehouse: Warehouse, api: VideoApi, backdate: bool = False
    ) -> None:
        self.warehouse = warehouse
        self.api = api
        self.backdate = backdate
        self.accepted = warehouse.table(specs.ACCEPTED_RUNS)
        self.outcomes = warehouse.table(specs.FETCH_OUTCOMES)
        self.audit = warehouse.table(specs.INGESTION_AUDIT)

    def run(self, runs: DataFrame) -> DataFrame:
        """Ingest runs ``(started_at, region_list)`` not seen before; return the new audit rows."""
        self.warehouse.set_up()
        audit_head = self.audit.head()
        accepted_head = self.accepted.head()
        new_runs = runs.join(self.accepted.read(), "started_at", "anti")
        self.accepted.append_if_any(
            new_runs.select("started_at", "region_list"), after=accepted_head
        )
        for batch_id in range(
            audit_head.notes.get(INGEST_BATCH_KEY, 0) + 1,
            self.accepted.head().number + 1,
        ):
            self._complete(batch_id)
        return self.audit.added_since(audit_head.number)

    def fetch(self, runs: DataFrame) -> DataFrame:
        """Call the API once per request and return the stored outcomes, without loading bronze."""
        stored = self.outcomes.written(
            [self.outcomes.append(self._answers(runs)).number]
        )
        return stored.select(self.outcomes.spec.names())

    def _complete(self, batch_id: int) -> None:
        runs = self.accepted.written([batch_id])
        fetch_commit = _append_idempotent(
            self.outcomes, batch_id, lambda: self._answers(runs)
        )
        outcomes = self.outcomes.written([fetch_commit])

        def load_feed(feed: Feed) -> None:
            _append_idempotent(
                self.warehouse.bronze(feed),
                batch_id,
                lambda: self._stamped(outcomes, feed),
            )

        run_in_parallel(self.warehouse.spark, load_feed, FEEDS)
        _append_idempotent(self.audit, batch_id, lambda: self._audited(runs, outcomes))

    def _answers(self, runs: DataFrame) -> DataFrame:
        return classify_responses(self.api.fetch(plan_requests(runs)))

    def _stamped(self, outcomes: DataFrame, feed: Feed) -> DataFrame:
        rows = build_bronze_rows(outcomes.where(f"feed_folder = '{feed.name}'"), feed)
        return (
            rows.selectExpr("*", "ingestion_timestamp AS created_at")
            if self.backdate
            else rows
        )

    def _audited(self, runs: DataFrame, outcomes: DataFrame) -> DataFrame:
        completed_at = f"{timestamp_literal(self.warehouse.clock())} AS completed_at"
        return (
            build_audit_rows(runs, outcomes)
            .selectExpr("*", completed_at)
            .orderBy("started_at")
        )


def _append_idempotent(
    table: AppendTable, batch_id: int, build_rows: Callable[[], DataFrame]
) -> int:
    """Append a batch unless it is already committed; return the number of its commit."""
    head = table.head()
    if head.notes.get(INGEST_BATCH_KEY, 0) < batch_id:
        head = table.append(
            build_rows(),
            {INGEST_BATCH_KEY: batch_id, "batch_commit": head.number + 1},
            head,
        )
        log.info("Loaded %d rows into %s", head.rows, table.spec.name)
    return head.notes["batch_commit"]


def load_bronze(warehouse: Warehouse, feed: Feed, responses: DataFrame) -> int:
    """Append the feed's successful responses to bronze with run metadata; return the row count."""
    bronze = warehouse.bronze(feed)
    row_count = bronze.append(build_bronze_rows(responses, feed)).rows
    log.info("Loaded %d rows into %s", row_count, bronze.spec.name)
    return row_count


def ingest_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest all pending runs from their recorded responses in a sandbox; return the audit rows."""
    api = RecordedApi(read_table(spark, tables, "api_responses"))
    job = IngestJob(Warehouse.sandbox(spark, tables), api)
    return job.run(read_table(spark, tables, "run_settings")).drop("created_at")


def fetch_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the outcome of each request in the pending runs, using the recorded responses."""
    api = RecordedApi(read_table(spark, tables, "api_responses"))
    job = IngestJob(Warehouse.sandbox(spark), api)
    outcomes = job.fetch(read_table(spark, tables, "run_settings"))
    return outcomes.select(*REQUEST_COLUMNS, "status", "item_count", "error")


def fetch_live_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Fetch both feeds for the pending runs from the live API and return the stored outcomes.

    If the environment has no API key, no requests are sent and every outcome reports that.
    """
    job = IngestJob(Warehouse.sandbox(spark), LiveApi())
    return job.fetch(read_table(spark, tables, "run_settings"))


def load_bronze_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Load all recorded video responses into a new bronze table and return it."""
    return _load_recorded(spark, tables, VIDEOS)


def load_bronze_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Load all recorded category responses into a new bronze table and return it."""
    return _load_recorded(spark, tables, CATEGORIES)


def _load_recorded(spark: SparkSession, tables: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.sandbox(spark)
    load_bronze(warehouse, feed, read_payloads(spark, tables, "api_responses"))
    return warehouse.bronze(feed).read()


def split_setting_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each run's region and table lists into normalized entries with 1-based positions."""
    lists_expr = f"explode(map('region', {REGIONS}, 'table', {TABLE_LIST_EXPR})) AS (kind, entries)"
    return (
        read_table(spark, tables, "run_settings")
        .selectExpr("started_at", lists_expr)
        .selectExpr("started_at", "kind", "posexplode(entries) AS (index, entry)")
        .selectExpr("started_at", "kind", "entry", "index + 1 AS position")
    )
