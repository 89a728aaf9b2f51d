"""The warehouse: all layers, tables and streaming checkpoints under a single root path."""

from __future__ import annotations

import threading
from collections.abc import Container, Iterable, Mapping
from contextlib import suppress

from pyspark.sql import SparkSession

from trendmill.feeds import Feed
from trendmill.runtime import Clock, UsageError, scratch_path, utc_now
from trendmill.storage import specs
from trendmill.storage.catalog import create_database
from trendmill.storage.daily import DailyTable
from trendmill.storage.folder import Folder
from trendmill.storage.keyed import KeyedTable
from trendmill.storage.specs import TableSpec
from trendmill.storage.tables import STAGING_FOLDER, AppendTable

AnyTable = AppendTable | DailyTable | KeyedTable

SETTINGS_FILE = "_warehouse.json"


class Warehouse:
    """The tables stored under ``root``, with write timestamps supplied by ``clock``.

    ``base`` maps table names to existing Parquet tables that provide their initial rows. Base
    tables are never copied or modified, so adopting historical data of any size has no upfront
    cost. `set_up` persists the mapping, so it only needs to be passed once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Mapping[str, str] | None = None,
        clock: Clock = utc_now,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        if self.is_set_up():
            stored_base = self.root.read_json(SETTINGS_FILE)["base"]
            if base and base != stored_base:
                raise UsageError(f"{root} was set up on other base tables")
            base = stored_base
        self.base = dict(base or {})
        self.clock = clock
        self._tables: dict[TableSpec, AnyTable] = {}
        self._lock = threading.Lock()

    @classmethod
    def sandbox(
        cls,
        spark: SparkSession,
        tables_dir: str | None = None,
        clock: Clock = utc_now,
        without: Container[str] = (),
    ) -> Warehouse:
        """Create a warehouse in the shared scratch directory, to run jobs in isolation.

        The tables in ``tables_dir``, except those named in ``without``, are its read-only base.
        """
        table_paths = discover_tables(spark, tables_dir) if tables_dir else {}
        base = {name: path for name, path in table_paths.items() if name not in without}
        return cls(spark, scratch_path(spark, "warehouse"), base, clock)

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse with no cached state, as after a restart."""
        return Warehouse(self.spark, self.root.path, self.base, self.clock)

    def is_set_up(self) -> bool:
        return (self.root / SETTINGS_FILE).exists()

    def ensure(self, table_specs: Iterable[TableSpec] = specs.CORE_TABLES) -> None:
        """Create missing layer databases and tables in the Spark catalog. Nothing is dropped."""
        for layer in specs.LAYERS:
            create_database(self.root, layer)
        for spec in table_specs:
            self.table(spec).register()
        self.set_up()

    def set_up(self) -> None:
        """Create core table directories and save the base mapping, without touching the catalog."""
        for spec in specs.CORE_TABLES:
            self.table(spec).folder.make()
        if not self.is_set_up():
            with (self.root / STAGING_FOLDER).draft() as staged_dir, suppress(
                FileExistsError
            ):
                staged_dir.write_json(SETTINGS_FILE, {"base": self.base})
                (staged_dir / SETTINGS_FILE).rename(self.root / SETTINGS_FILE)

    def table(self, spec: TableSpec) -> AnyTable:
        with self._lock:
            if spec not in self._tables:
                table_cls = (
                    KeyedTable
                    if spec.key
                    else DailyTable if spec.whole_days else AppendTable
                )
                self._tables[spec] = table_cls(
                    self.root, spec, self.clock, self.base.get(spec.name)
                )
            return self._tables[spec]

    def bronze(self, feed: Feed) -> AppendTable:
        return self.table(specs.bronze(feed))

    def landing(self, feed: Feed) -> AppendTable:
        return self.table(specs.feed_landing(feed))

    def silver(self, feed: Feed, key: tuple[str, ...] = ()) -> KeyedTable:
        return self.table(specs.silver(feed, key))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return (self.root / "checkpoints" / stream_name).path


def discover_tables(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Map table names to paths for each ``NAME.parquet`` file or directory in ``tables_dir``."""
    location = Folder(spark, tables_dir).absolute()
    names = [name for name in location.names() if name.endswith(".parquet")]
    if not names:
        raise UsageError(f"{tables_dir} holds no tables")
    return {name.removesuffix(".parquet"): (location / name).path for name in names}
