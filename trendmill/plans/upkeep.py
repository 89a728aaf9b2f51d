"""Warehouse maintenance: table setup, bronze compaction and chart history updates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trendmill.analytics.catalog import publish_catalog
from trendmill.feeds import VIDEOS, Feed
from trendmill.functions.aggregates import aliased_exprs
from trendmill.operators.ranking import SortKey
from trendmill.operators.salted import WRITER, rebalance_for_write, lookup_join
from trendmill.operators.sightings import (
    OBSERVATION_ORDER,
    explode_entries,
    deduplicate_entries,
)
from trendmill.plans.inventory import existing_tables
from trendmill.runtime import run_in_parallel, materialize, spread
from trendmill.sources.tables import read_table
from trendmill.storage import specs
from trendmill.storage.catalog import database_name
from trendmill.storage.commits import ROW_LOCATION_COLUMN
from trendmill.storage.daily import DailyTable
from trendmill.storage.keyed import KeyedTable
from trendmill.storage.specs import TableSpec
from trendmill.storage.warehouse import Warehouse

# Break ties on ingestion_id, since the same response may have been loaded under two run IDs.
SNAPSHOT_ORDER = (*OBSERVATION_ORDER, SortKey("ingestion_id", descending=True))


def describe_columns(warehouse: Warehouse, layers: Sequence[str]) -> DataFrame:
    """Return the position, type, and row and non-null counts of the layers' catalog columns."""
    spark = warehouse.spark

    def profile_table(layer: str, table: str) -> DataFrame:
        df = spark.table(f"{database_name(warehouse.root, layer)}.{table}")
        columns = ", ".join(
            f"struct('{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,"
            f" count(*) AS row_count, count({name}) AS filled_count)"
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.selectExpr(f"array({columns}) AS columns").selectExpr(
            f"'{layer}' AS layer", f"'{table}' AS table_name", "inline(columns)"
        )

    profiles = (
        profile_table(layer, table.name)
        for layer in layers
        for table in spark.catalog.listTables(database_name(warehouse.root, layer))
        if not table.isTemporary
    )
    return reduce(DataFrame.union, profiles)


def ensure_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Create a sandbox warehouse, copy the core tables into it, and profile its columns.

    Setup runs again after the copy, as it does at the start of every job.
    """
    warehouse = Warehouse.sandbox(spark)
    warehouse.ensure()

    def copy_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        df = read_table(spark, tables, spec.name)
        (table.upsert if spec.key else table.append)(df)

    run_in_parallel(spark, copy_table, specs.CORE_TABLES)
    warehouse.ensure()
    return describe_columns(warehouse, ["bronze", "silver", "gold"])


def deduplicate_responses(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct response, with its occurrence count in ``copies``.

    Keeps the earliest created row; the remaining columns break ties, nulls last. Payloads are
    compared by hash and are only shuffled if the set of duplicates is too large to broadcast.
    """
    value_columns = [
        name for name in df.columns if name not in (*key_columns, ROW_LOCATION_COLUMN)
    ]
    sort_columns = sorted(value_columns, key=lambda name: name != "created_at")
    sort_fields = "".join(f"{name} IS NULL, {name}, " for name in sort_columns)
    dedup_keys = [*(name for name in key_columns if name != "raw_json"), "_digest"]
    hashed = df.selectExpr("*", "unhex(sha2(raw_json, 256)) AS _digest")
    duplicates = hashed.groupBy(*dedup_keys).agg(
        *aliased_exprs(
            _kept=f"min(struct({sort_fields}{ROW_LOCATION_COLUMN})).{ROW_LOCATION_COLUMN}",
            copies="count(*)",
        )
    )
    duplicates = materialize(duplicates.where("copies > 1"), "repeated-loads")
    deduplicated = lookup_join(
        hashed, duplicates, dedup_keys, ROW_LOCATION_COLUMN, "left"
    ).where(f"_kept IS NULL OR _kept = {ROW_LOCATION_COLUMN}")
    return deduplicated.selectExpr(
        *key_columns, *value_columns, "coalesce(copies, 1) AS copies"
    )


def compact(warehouse: Warehouse, feed: Feed) -> KeyedTable:
    """Publish a deduplicated copy of the feed's bronze table, with few files per creation day.

    The source bronze table is not modified.
    """
    bronze = warehouse.bronze(feed)
    compacted = warehouse.table(specs.compact_bronze_spec(feed))
    deduplicated = deduplicate_responses(
        bronze.located(bronze.head()), compacted.spec.key
    ).selectExpr("*", "CAST(created_at AS DATE) AS created_day")
    compacted.replace(rebalance_for_write(deduplicated, "created_day", "raw_json"))
    return compacted


def compact_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the bronze videos in a sandbox and return the result with hashed payloads."""
    compacted = compact(Warehouse.sandbox(spark, tables), VIDEOS)
    return compacted.read(internal=True).selectExpr(
        "ingestion_id",
        "region",
        "ingestion_timestamp",
        "sha2(raw_json, 256) AS payload_sha256",
        "video_count",
        "source",
        "created_at",
        "created_day",
        "copies",
    )


def update_chart_history(warehouse: Warehouse) -> DailyTable:
    """Merge observations from unprocessed bronze commits into the chart history.

    Only new commits are parsed, and only the affected day partitions are rewritten. Reloading a
    response adds no rows. A late-arriving response replaces a stored observation only if it ranks
    the video higher.
    """
    bronze = warehouse.bronze(VIDEOS)
    history = warehouse.table(specs.CHART_HISTORY)
    head = history.head()
    new_commits = history.unseen_commits(bronze)
    if not new_commits:
        return history

    def deduplicate(entries: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
        # A video's entries share long text fields, so sorting improves shuffle compression.
        sorted_entries = entries.sortWithinPartitions("song_id")
        keys = ["song_id", "seen_at", "region"]
        rebalanced = rebalance_for_write(
            sorted_entries, "day", "song_id", keys=keys, sizes=sizes
        )
        return deduplicate_entries(
            rebalanced, order=SNAPSHOT_ORDER, within=["day", WRITER]
        ).drop(WRITER)

    responses = bronze.written(new_commits)
    observations = deduplicate(
        explode_entries(spread(responses), *VIDEOS.columns),
        _estimate_chart_sizes(responses),
    )
    history.add_to_days(
        observations, deduplicate, {bronze.spec.name: new_commits[-1]}, head
    )
    return history


def _estimate_chart_sizes(responses: DataFrame) -> DataFrame:
    """Return each response's ``day`` and estimated ``size`` without parsing its payload.

    A missing or out-of-range count defaults to the maximum chart size.
    """
    count_column = VIDEOS.count_column
    max_results = dict(VIDEOS.parameters)["maxResults"]
    return responses.selectExpr(
        "CAST(ingestion_timestamp AS DATE) AS day",
        f"IF({count_column} BETWEEN 1 AND {max_results}, {count_column}, {max_results}) AS size",
    )


def video_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Build the chart history in a sandbox and return it. Silver does not retain this history."""
    return update_chart_history(Warehouse.sandbox(spark, tables)).read()


def run_maintenance(warehouse: Warehouse) -> list[str]:
    """Run daily maintenance: compact keyed tables, then update the catalog and chart history.

    Safe to run concurrently with the streams. Returns the paths of superseded folders, which are
    left in place for reads still in progress.
    """
    keyed_tables = [
        table for table in existing_tables(warehouse) if isinstance(table, KeyedTable)
    ]
    run_in_parallel(warehouse.spark, KeyedTable.compact, keyed_tables)
    publish_catalog(warehouse)
    update_chart_history(warehouse)
    return [path for table in existing_tables(warehouse) for path in table.superseded()]
