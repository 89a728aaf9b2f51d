"""Spark session configuration, shared scratch space and execution helpers."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Clock = Callable[[], datetime]
Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger("trendmill")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Payloads are tens of kilobytes each, so the default of 4,096 rows makes very large batches.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Payloads compress more than 10x, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # A merge runs many small query plans, which a long-running job repeats for every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


class UsageError(ValueError):
    """A non-retryable error caused by a missing or invalid setting or argument."""


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for wide JSON rows. Correctness does not depend on it."""
    builder = SparkSession.builder.appName("trendmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise UsageError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = Path(_local_scratch().name).as_uri()
    return f"{shared_dir.rstrip('/')}/trendmill/{label}-{uuid.uuid4().hex}"


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="trendmill-", ignore_cleanup_errors=True)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_columns: Sequence[str] = (),
    codec: str = "zstd",
) -> None:
    """Write Parquet to a new folder. For payloads, zstd is both faster and smaller than snappy."""
    rows.write.parquet(
        path, partitionBy=list(partition_columns) or None, compression=codec
    )


def materialize(rows: DataFrame, label: str, codec: str = "zstd") -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage, tolerates executor loss, and gives the planner accurate size
    statistics for choosing a join strategy.
    """
    path = scratch_path(rows.sparkSession, label)
    write_parquet(rows, path, codec=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a file scan if it has too few partitions for CPU-heavy work such as parsing.

    Input splits are based on compressed size, so a small table may leave most cores idle. Such a
    scan is fully shuffled; any other is returned unchanged. The check does not read any rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


def create_metadata_df(
    spark: SparkSession, rows: Sequence[Mapping], column_types: Mapping[str, str]
) -> DataFrame:
    """Build a small, ordered, single-partition metadata DataFrame without a Python worker."""
    schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    rows_json = json.dumps(rows, default=datetime.isoformat)
    return spark.sql(
        "SELECT inline(from_json(:rows, :schema))",
        args={"rows": rows_json, "schema": f"array<struct<{schema}>>"},
    )


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run the Spark jobs for independent items concurrently and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
