"""Discover which of the jobs' declared tables exist in a warehouse and register them for SQL."""

from __future__ import annotations

from collections.abc import Iterator

from trendmill.analytics.catalog import VIDEO_CATALOG
from trendmill.feeds import FEEDS
from trendmill.functions.text import quoted_name
from trendmill.plans.repair import repaired_landing_spec
from trendmill.plans.sync import landing_table
from trendmill.storage import specs
from trendmill.storage.specs import TableSpec
from trendmill.storage.warehouse import AnyTable, Warehouse
from trendmill.streaming.chart_views import LIVE_VIEWS


def existing_tables(warehouse: Warehouse) -> list[AnyTable]:
    """Return every table that was created, written or backed by existing data, sorted by name."""
    tables = (
        warehouse.table(spec)
        for spec in sorted(_declared_specs(warehouse), key=lambda s: s.name)
    )
    return [table for table in tables if table.base or table.folder.exists()]


def register_tables(warehouse: Warehouse) -> None:
    """Register every table in the Spark catalog and as a temp view under its unqualified name."""
    tables = existing_tables(warehouse)
    if tables:
        warehouse.ensure(table.spec for table in tables)
    for table in tables:
        table.entry.refresh()
        warehouse.spark.table(table.entry.name).createOrReplaceTempView(
            quoted_name(table.spec.name)
        )


def _declared_specs(warehouse: Warehouse) -> Iterator[TableSpec]:
    def list_table_suffixes(layer: str, prefix: str) -> list[str]:
        names = (warehouse.root / layer).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    yield from (
        *specs.SPECS_BY_NAME.values(),
        specs.ACCEPTED_RUNS,
        specs.CHART_HISTORY,
        VIDEO_CATALOG,
    )
    for view in LIVE_VIEWS:
        yield from view.tables()
    for feed in FEEDS:
        yield from (repaired_landing_spec(feed), specs.compact_bronze_spec(feed))
        for key_suffix in list_table_suffixes(
            "silver", f"{specs.silver(feed).name}_by_"
        ):
            yield specs.silver(feed, tuple(key_suffix.split("_and_")))
    yield from map(specs.quarantine, list_table_suffixes("quarantine", ""))
    yield from (
        landing_table(warehouse, name, feeds={}).spec
        for name in list_table_suffixes("landing", "landed_")
    )
