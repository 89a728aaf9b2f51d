"""Parquet tables with a declared schema, read and written as DataFrames."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, Observation

from trendmill.functions.aggregates import aliased_exprs
from trendmill.runtime import Clock
from trendmill.storage.catalog import CatalogEntry
from trendmill.storage.commits import (
    COMMIT_COLUMN,
    COMMIT_KEY,
    FILE_COMMIT_EXPR,
    ROW_LOCATION_COLUMN,
    ROW_LOCATION_EXPR,
    Commit,
    CommitLog,
    ConcurrentWriteError,
    staged,
)
from trendmill.storage.conform import (
    conform_to_spec,
    assign_record_ids,
    to_parquet_bytes,
    with_ids,
)
from trendmill.storage.folder import Folder
from trendmill.storage.specs import TableSpec

STAGING_FOLDER = "staging"


class Table(ABC):
    """Base class for tables with a spec, a commit log and validated writes.

    ``base`` is the path of an existing Parquet table whose rows are treated as commit 0. It is read
    in place and never modified.
    """

    def __init__(
        self, root: Folder, spec: TableSpec, clock: Clock, base: str | None
    ) -> None:
        self.spark = root.spark
        self.spec = spec
        self.base = base
        self.folder = root / spec.layer / spec.name
        self.staging = root / STAGING_FOLDER
        self.entry = CatalogEntry(root, spec, base)
        self._commits = CommitLog(self.folder)
        self._clock = clock
        self._lock = threading.RLock()

    def register(self) -> None:
        """Register the table in the Spark catalog, with its column types and comments."""
        self.entry.create(self._current_rows_sql())

    def exists(self) -> bool:
        """Return whether the table has a base table or at least one commit."""
        return bool(self.base or self.head().number)

    def stored_columns(self) -> list[str] | None:
        """Return the column names in the table's files, or None if the table does not exist."""
        if not self.exists():
            return None
        return self.spark.read.parquet(
            self.base or self._commits[self.head().number].path
        ).columns

    def commit(self, number: int) -> Commit:
        return self._commits.get(number)

    def head(self) -> Commit:
        """Return the latest commit, or commit 0 if nothing has been written yet."""
        return self._commits.head()

    def reached(self, progress_key: str) -> int:
        """Return the last processed source commit recorded under ``progress_key``.

        Returns -1 if nothing has been processed, not even the source's base table.
        """
        return self.head().notes.get(progress_key, -1)

    def unseen_commits(self, source: Table) -> range:
        """Return the commit numbers of ``source`` that this table has not processed yet."""
        return range(self.reached(source.spec.name) + 1, source.head().number + 1)

    def read(self, internal: bool = False) -> DataFrame:
        """Read the table as of the latest commit; later writes do not affect the result."""
        df = self._rows(self.head())
        internal_columns = [
            column.name for column in self.spec.columns if column.internal
        ]
        return df.drop(*internal_columns) if internal_columns and not internal else df

    def written(self, commits: Sequence[int], numbered: bool = False) -> DataFrame:
        """Read the rows written by the given commits, including internal columns.

        If ``numbered`` is set, add each row's commit number as `COMMIT_COLUMN`.
        """
        paths = [self._commits[number].path for number in commits if number]
        scans = []
        if (0 in commits and self.base) or not paths:
            scans.append((self._base_rows(0 in commits), "0L"))
        if paths:
            scans.append((self._scan(paths), FILE_COMMIT_EXPR))
        return reduce(
            DataFrame.union,
            (
                df.selectExpr("*", f"{expr} AS {COMMIT_COLUMN}") if numbered else df
                for df, expr in scans
            ),
        )

    def publish(self, staged_dir: Folder, metadata: Mapping, after: Commit) -> Commit:
        """Commit staged files that match the table's schema.

        ``after`` is the commit that the write is based on. Raises `ConcurrentWriteError` if it is
        no longer the latest commit.
        """
        return self._commits.publish(staged_dir, after, metadata)

    def put(
        self, records: Sequence[Mapping], metadata: Mapping | None = None
    ) -> Commit:
        """Commit a small batch of complete bookkeeping records, assigning any missing IDs.

        The records are written without a Spark job, so failures can be logged even when no executor
        is available. Write conflicts are retried, so multiple jobs can share the table. Values in
        ``metadata`` track progress and never decrease.
        """
        with self._lock:
            while True:
                with suppress(ConcurrentWriteError):
                    return self._put(records, metadata or {}, self.head())

    def superseded(self) -> list[str]:
        """Return directories that new reads no longer need and storage can expire, oldest first."""
        return []

    @abstractmethod
    def _rows(self, head: Commit) -> DataFrame:
        """Return the table's rows as of a commit, including internal columns."""

    def _current_rows_sql(self) -> str | None:
        """Return the SQL equivalent of `_rows`, or None if every stored row is current.

        The query selects from ``stored``, which contains the rows of all data files.
        """
        return None

    def _put(
        self, records: Sequence[Mapping], metadata: Mapping, after: Commit
    ) -> Commit:
        commit_metadata = {
            name: max(value, after.notes.get(name, value))
            for name, value in metadata.items()
        }
        if id_column := self.spec.identity:
            records, commit_metadata["last_id"] = assign_record_ids(
                records, id_column, self._last_id(after)
            )
        with self.staging.draft() as staged_dir:
            staged_dir.write_bytes(
                "records.parquet", to_parquet_bytes(records, self.spec)
            )
            return self.publish(
                staged_dir, {**commit_metadata, "rows": len(records)}, after
            )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.spec.ddl(internal=True))
        if self.spec.partition:
            return (
                reader.option("basePath", self.folder.path)
                .parquet(*paths)
                .drop(COMMIT_KEY)
            )
        return reader.parquet(*paths)

    def _base_rows(self, include_base: bool) -> DataFrame:
        if include_base and self.base:
            df = self.spark.read.schema(self.spec.ddl()).parquet(self.base)
        else:
            df = self.spark.sql("SELECT 1 LIMIT 0")
        if df.columns == self.spec.names(internal=True):
            return df
        return conform_to_spec(df, self.spec, self._clock(), check=False)

    def _write(
        self, df: DataFrame, metadata: Mapping, after: Commit, skip_empty: bool = False
    ) -> Commit | None:
        # Collect metrics in the write tasks so that a retried task is counted only once.
        observation = Observation()
        metric_exprs = {"rows": "count(*)"}
        if id_column := self.spec.identity:
            last_id = self._last_id(after)
            df = with_ids(df, id_column, last_id)
            metric_exprs["last_id"] = f"greatest(max({id_column}), {last_id}L)"
        df = conform_to_spec(df, self.spec, self._clock()).observe(
            observation, *aliased_exprs(**metric_exprs)
        )
        with staged(self.staging, df, self.spec.layout) as staged_dir:
            metrics = observation.get
            if skip_empty and not metrics["rows"]:
                return None
            return self.publish(staged_dir, {**metadata, **metrics}, after)

    def _last_id(self, head: Commit) -> int:
        if "last_id" in head.notes or not self.base:
            return head.notes.get("last_id", 0)
        return (
            self.written([0])
            .selectExpr(f"coalesce(max({self.spec.identity}), 0)")
            .first()[0]
        )


class AppendTable(Table):
    """An append-only table. When written with `append`, it can also be read as a stream."""

    def append(
        self,
        df: DataFrame,
        metadata: Mapping | None = None,
        after: Commit | None = None,
    ) -> Commit:
        """Append rows by column name. Missing columns get defaults; unknown ones are rejected."""
        self._refuse_unknown_columns(df)
        with self._lock:
            return self._write(df, metadata or {}, after or self.head())

    def append_if_any(
        self,
        df: DataFrame,
        metadata: Mapping | None = None,
        after: Commit | None = None,
    ) -> int:
        """Append in one pass, skipping the commit if ``df`` is empty, and return the row count."""
        if not set(df.columns) <= set(self.spec.names(internal=True)) and df.isEmpty():
            return 0
        self._refuse_unknown_columns(df)
        commit = self._write(df, metadata or {}, after or self.head(), skip_empty=True)
        return commit.rows if commit else 0

    def append_in_turn(self, df: DataFrame, partition_expr: str) -> Iterator[Commit]:
        """Stage ``df`` in one pass, then commit one partition per iteration.

        ``partition_expr`` is the SQL expression to partition by. Its values are cast to string and
        committed in ascending order, nulls first.
        """
        # Hex encoding is path-safe and preserves sort order; the prefix distinguishes "" from null.
        label_expr = (
            f"coalesce(concat('1', hex(CAST({partition_expr} AS STRING))), '0') AS part"
        )
        labelled_df = conform_to_spec(df, self.spec, self._clock()).selectExpr(
            "*", label_expr
        )
        with staged(
            self.staging, labelled_df, ["part", *self.spec.layout]
        ) as staged_dir:
            for partition_dir in staged_dir.partitions("part").values():
                yield self.publish(partition_dir, {}, self.head())

    def added_since(self, commit_number: int) -> DataFrame:
        """Return the rows appended after a commit. For commit 0, this excludes only the base."""
        return self.written(range(commit_number + 1, self.head().number + 1))

    def located(self, head: Commit) -> DataFrame:
        """Return the rows as of a commit, with `ROW_LOCATION_COLUMN` to distinguish duplicates."""
        paths = [self._commits[number + 1].path for number in range(head.number)]
        reader = self.spark.read.schema(self.spec.ddl()).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*paths, *filter(None, [self.base]))
        return df.selectExpr("*", f"{ROW_LOCATION_EXPR} AS {ROW_LOCATION_COLUMN}")

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream existing and future rows, with about ``batch_bytes`` of files per micro-batch."""

        def read_file_stream(path: str) -> DataFrame:
            limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
            reader = self.spark.readStream.schema(self.spec.ddl())
            return reader.options(recursiveFileLookup=True, **limit_options).parquet(
                path
            )

        self.folder.make()
        if not self.base:
            return read_file_stream(self.folder.path)
        # The file stream source accepts a single file only if its path is a glob pattern.
        parent, name = self.base.rsplit("/", 1)
        return read_file_stream(f"{parent}/{{{name}}}").union(
            read_file_stream(self.folder.path)
        )

    def _rows(self, head: Commit) -> DataFrame:
        return self.written(range(head.number + 1))

    def _refuse_unknown_columns(self, df: DataFrame) -> None:
        if unknown_columns := [
            name for name in df.columns if name not in self.spec.names(True)
        ]:
            raise ValueError(
                f"{self.spec.name} has no column {', '.join(unknown_columns)}"
            )
