"""Gold tables updated incrementally from bronze streams, exact even with late or duplicate rows.

Spark's stateful operators need a watermark to evict state, and drop data that arrives behind it.
Here a response may be days late, and may even supersede a sighting that was already counted. State
is therefore stored in tables: each batch is parsed once into narrow entries, and only the affected
days are recomputed. Results that span days are built from daily summaries. Every step is
idempotent, which makes restarts safe.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame

from trendmill.feeds import Feed
from trendmill.operators.salted import rebalance_for_write
from trendmill.operators.sightings import explode_entries, deduplicate_entries
from trendmill.runtime import run_in_parallel, spread
from trendmill.storage.daily import DailyTable
from trendmill.storage.keyed import KeyedTable
from trendmill.storage.specs import TIME, TableSpec, daily_table_spec, nullable_columns
from trendmill.storage.warehouse import Warehouse
from trendmill.streaming.batches import StreamingJob


class LiveView(StreamingJob):
    """Incrementally maintains the ``spec`` table from the item columns listed per feed in ``inputs``.

    If ``batch_bytes`` is set, a backlog is processed in batches of roughly that total file size.
    """

    spec: ClassVar[TableSpec]
    inputs: ClassVar[Mapping[Feed, tuple[str, ...]]]
    state_spec: ClassVar[TableSpec | None] = None

    def __init__(self, warehouse: Warehouse, batch_bytes: int | None = None) -> None:
        super().__init__(warehouse, self.spec.name)
        self.result = warehouse.table(self.spec)
        self.batch_bytes = batch_bytes

    @classmethod
    def tables(cls) -> list[TableSpec]:
        """Return the specs of the view's result table and any state tables it may use."""
        return [
            cls.spec,
            *filter(None, [cls.state_spec]),
            *map(cls._entries_spec, cls.inputs),
        ]

    @abstractmethod
    def absorb(self, entries: Mapping[Feed, DataFrame]) -> None:
        """Process the list entries of one micro-batch and update the result table."""

    def read(self) -> DataFrame:
        return self.result.read()

    def store(self, entries: Mapping[Feed, DataFrame]) -> list[DailyTable]:
        """Add each feed's entries to this view's sighting history, partitioned by day."""

        def store_feed_entries(feed: Feed) -> DailyTable:
            def deduplicate_and_rebalance(df: DataFrame) -> DataFrame:
                return rebalance_for_write(deduplicate_entries(df, feed), "day", "*")

            table = self.warehouse.table(self._entries_spec(feed))
            table.add_to_days(
                deduplicate_and_rebalance(entries[feed]),
                deduplicate_and_rebalance,
                {},
                table.head(),
            )
            return table

        return run_in_parallel(self.warehouse.spark, store_feed_entries, entries)

    @classmethod
    def _entries_spec(cls, feed: Feed) -> TableSpec:
        fields = feed.fields_named(
            [feed.key, "region", "search_etag", *cls.inputs[feed]]
        )
        column_types = {field.name: field.data_type for field in fields}
        return daily_table_spec(
            "state",
            f"{cls.spec.name}_listed_{feed.name}",
            f"The sightings behind {cls.spec.name}",
            nullable_columns(**column_types, seen_at=TIME, position="int"),
        )

    def _stream(self) -> DataFrame:
        streams = (
            self.warehouse.bronze(feed)
            .stream(self.batch_bytes)
            .selectExpr(
                f"'{feed.name}' AS feed", "region", "ingestion_timestamp", "raw_json"
            )
            for feed in self.inputs
        )
        return reduce(DataFrame.union, streams)

    def _take(self, batch_df: DataFrame) -> None:
        bronze_df = spread(batch_df)
        self.absorb(
            {
                feed: explode_entries(
                    bronze_df.where(f"feed = '{feed.name}'"), *columns, feed=feed
                )
                for feed, columns in self.inputs.items()
            }
        )


def refresh_days(
    target: DailyTable,
    sources: Sequence[DailyTable],
    transform: Callable[..., DataFrame],
) -> None:
    """Recompute the day partitions with new source rows since ``target`` was last refreshed.

    ``transform`` receives all rows for those days, one DataFrame per source. No other day is read.
    """
    head = target.head()
    pending_commits = {source: target.unseen_commits(source) for source in sources}
    changed_days = {
        day
        for source in sources
        for day in source.days_written(pending_commits[source])
    }
    result_df = transform(*(source.read_days(changed_days) for source in sources))
    offsets = {
        source.spec.name: commits.stop - 1
        for source, commits in pending_commits.items()
    }
    target.replace_days(rebalance_for_write(result_df, "day", "*"), offsets, head)


def refresh_keys(
    target: KeyedTable,
    summaries: DailyTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the keys in partitions rewritten since the last refresh, using their full history."""
    head = target.head()
    pending_commits = target.unseen_commits(summaries)
    summaries_df = summaries.read()
    if head.number:
        changed_df = summaries.read_days(summaries.days_written(pending_commits))
        summaries_df = summaries_df.join(changed_df, list(target.spec.key), "semi")
    target.upsert(
        transform(summaries_df), {summaries.spec.name: pending_commits.stop - 1}, head
    )
