"""Merge a landing table into silver, as either a batch or a streaming job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame, Observation

from trendmill.feeds import Feed
from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.text import format_error
from trendmill.operators.merge import (
    LATEST_FIRST,
    LATEST_FIRST_NULLS_LAST,
    compute_upserts,
    deduplicate_valid_items,
)
from trendmill.operators.screen import (
    REJECTION_COLUMNS,
    IS_ITEM,
    IS_VALID_ITEM,
    to_silver_rows,
    rejected_rows,
    validate_items,
    with_rejection_details,
)
from trendmill.runtime import log, spread
from trendmill.storage import specs
from trendmill.storage.commits import (
    COMMIT_COLUMN,
    Commit,
    ConcurrentWriteError,
    staged,
)
from trendmill.storage.folder import Folder
from trendmill.storage.warehouse import Warehouse
from trendmill.streaming.batches import StreamingJob
from trendmill.streaming.process_log import IDLE_NOTE, ProcessLogEntry, ProcessLog

# Commit metadata key for the last landing commit applied to silver or quarantine.
LANDING_COMMIT_KEY = "landing_commit"
# Commit metadata key for the list of landing commits that contain replayed rows.
REPLAYS_KEY = "replays"
# Metrics observed on a batch's validated rows during the write.
BATCH_METRICS = {
    "oldest_created": "min(created_at)",
    "input_rows": f"count_if(NOT {IS_ITEM})",
    "set_aside": "count_if(set_aside)",
    "rows": f"count_if({IS_VALID_ITEM})",
}


class BadRecordsError(ValueError):
    """Raised when a strict merge encounters an invalid record."""


@dataclass(frozen=True)
class MergeRule:
    """Options that control how a merge validates and upserts its input.

    By default the latest item for each id overwrites the silver row regardless of age, items
    without an id add one row per merge, and bad records are quarantined.

    Attributes:
        key: Merge key to use instead of the feed's id. Items missing a key column are quarantined.
        only_if_newer: Prevent late or replayed items from overwriting newer data, which makes the
            result independent of batch boundaries. Items without a key are quarantined.
        strict: Fail the merge on the first bad record, and leave all its rows pending.
        repair: Parse payloads written as Python literals as their JSON equivalent.
    """

    key: tuple[str, ...] = ()
    only_if_newer: bool = False
    strict: bool = False
    repair: bool = False


class SilverMerge(StreamingJob):
    """Merges a feed's landing table into silver with exactly-once semantics.

    One Spark job parses a batch, deduplicates it by key and writes the files for both silver and
    quarantine. The commit that publishes them records the last landing commit they cover, and rows
    up to that commit are never reapplied, even when Spark retries an interrupted batch or a stream
    takes over from batch runs. The commit metadata also holds the merge's row counts, so its log
    entry can be closed even after a restart. If two merges process the same rows, one commits and
    the other is a no-op. Commits marked with `replay_metadata` are always merged ``only_if_newer``.
    """

    def __init__(
        self, warehouse: Warehouse, feed: Feed, rule: MergeRule | None = None
    ) -> None:
        self.feed = feed
        self.rule = rule or MergeRule()
        self.landing = warehouse.landing(feed)
        self.silver = warehouse.silver(feed, self.rule.key)
        entity_name = self.silver.spec.name.removeprefix("silver_")
        super().__init__(warehouse, f"merge_{entity_name}")
        self.quarantine = warehouse.table(specs.quarantine(f"rejected_{entity_name}"))
        self.history = warehouse.table(specs.MERGE_HISTORY)
        self.log = ProcessLog(warehouse)

    def pending(self) -> DataFrame:
        """Return the landing rows no completed merge has consumed, without advancing the offset."""
        return self.landing.written(self._pending_commits())

    def has_data(self) -> bool:
        return bool(self._pending_commits()) and not self.pending().isEmpty()

    def call(self) -> ProcessLogEntry:
        """Merge all pending rows. A failure is logged and returned rather than raised.

        Replays are merged separately, in commit order. Their counts are added to the result.
        """
        recovered_entry, entries = self.consume(), []
        for _, commits in groupby(self._pending_commits(), self._rule_for):
            entries.append(self._merge(list(commits)))
            if entries[-1].status != "SUCCESS":
                return entries[-1]
        if merged_entries := [
            entry for entry in entries if entry.error_message is None
        ]:
            return replace(
                merged_entries[-1],
                rows_inserted=sum(entry.rows_inserted for entry in merged_entries),
                rows_updated=sum(entry.rows_updated for entry in merged_entries),
            )
        if entries:
            return entries[-1]
        return recovered_entry or self._idle(
            ProcessLogEntry(self.name, self.warehouse.clock())
        )

    def consume(self, silver_commit: Commit | None = None) -> ProcessLogEntry | None:
        """Finalize the latest merge if it was interrupted after committing to silver."""
        silver_commit = silver_commit or self.silver.head()
        if _last_merged_commit(silver_commit) <= self.history.reached(self.name):
            return None
        return self.book(silver_commit)

    def book(self, silver_commit: Commit) -> ProcessLogEntry:
        """Close the log entry of a committed merge and record its rows as consumed."""
        metadata = silver_commit.notes
        entry = self.log.close(
            ProcessLogEntry(
                self.name,
                datetime.fromisoformat(metadata["started_at"]),
                metadata["log_id"],
            ),
            "SUCCESS",
            rows_inserted=metadata["rows_inserted"],
            rows_updated=metadata["rows_updated"],
        )
        run = {**metadata, **asdict(entry), "task_name": self.name}
        self.history.put([run], {self.name: run[LANDING_COMMIT_KEY]})
        return entry

    def _stream(self) -> DataFrame:
        return self.landing.stream()

    def _take(self, batch_df: DataFrame) -> None:
        """Merge each pending landing commit separately, oldest first.

        The micro-batch only signals that rows have arrived. They are read from their commits
        instead, which preserves commit boundaries regardless of the backlog size.
        """
        self.consume()
        for commit in self._pending_commits():
            log.info(
                "%s %s", self.name, self._merge([commit]).require_success().message
            )

    def _merge(self, commits: Sequence[int]) -> ProcessLogEntry:
        entry = self.log.open(self.name)
        while True:
            self.consume(silver_head := self.silver.head())
            commits = [
                number
                for number in commits
                if number > _last_merged_commit(silver_head)
            ]
            try:
                silver_commit = commits and self._publish(commits, entry, silver_head)
            except ConcurrentWriteError:
                log.info("%s was overtaken and starts again", self.name)
            except Exception as error:
                return self._fail(commits, entry, error)
            else:
                return self.book(silver_commit) if silver_commit else self._idle(entry)

    def _idle(self, entry: ProcessLogEntry) -> ProcessLogEntry:
        return self.log.close(entry, "SUCCESS", error_message=IDLE_NOTE)

    def _fail(
        self, commits: Sequence[int], entry: ProcessLogEntry, error: Exception
    ) -> ProcessLogEntry:
        entry = self.log.close(entry, "FAILED", error_message=format_error(error))
        run = {**asdict(entry), "task_name": self.name, LANDING_COMMIT_KEY: commits[-1]}
        try:
            metric_exprs = aliased_exprs(
                oldest_created=BATCH_METRICS["oldest_created"], input_rows="count(*)"
            )
            run |= self.landing.written(commits).agg(*metric_exprs).first().asDict()
            run["silver_rows"] = self.silver.size(self.silver.head())
        except Exception as metrics_error:
            log.warning(
                "The failed run of %s has no figures: %s",
                self.name,
                format_error(metrics_error),
            )
        self.history.put([run])
        return entry

    def _publish(
        self, commits: Sequence[int], entry: ProcessLogEntry, silver_head: Commit
    ) -> Commit | None:
        """Stage valid and rejected rows in one job, then commit quarantine before silver."""
        rule = self._rule_for(commits[0])
        quarantine_head = self.quarantine.head()
        observation = Observation()
        deduplicated_df = self._sifted(
            spread(self.landing.written(commits, numbered=True)), rule
        )
        # An interrupted merge may already have committed its rejected rows to quarantine.
        filtered_df = deduplicated_df.observe(
            observation, *aliased_exprs(**BATCH_METRICS)
        ).where(
            f"IF(set_aside, {COMMIT_COLUMN} > {_last_merged_commit(quarantine_head)}, {IS_ITEM})"
        )
        output_df = to_silver_rows(
            with_rejection_details(filtered_df, self.feed),
            self.feed,
            "set_aside",
            "created_at",
            *REJECTION_COLUMNS,
        )
        with staged(self.silver.staging, output_df, ["set_aside"]) as staging_dir:
            batch_info = {**observation.get, LANDING_COMMIT_KEY: commits[-1]}
            if not batch_info["input_rows"]:
                return None
            if (rejected_dir := staging_dir / "set_aside=true").exists():
                self.quarantine.publish(
                    rejected_dir,
                    {LANDING_COMMIT_KEY: batch_info[LANDING_COMMIT_KEY]},
                    quarantine_head,
                )
            metadata = {
                **batch_info,
                "log_id": entry.log_id,
                "started_at": entry.started_at.isoformat(),
            }
            return self._apply(
                staging_dir / "set_aside=false", rule, metadata, silver_head
            )

    def _sifted(self, rows: DataFrame, rule: MergeRule) -> DataFrame:
        merge_key = self.silver.spec.key
        validated_df = validate_items(
            rows,
            self.feed,
            ["created_at", COMMIT_COLUMN],
            required=merge_key if rule.key or rule.only_if_newer else (),
            repair=rule.repair,
        )
        if rule.strict:
            _fail_on_bad_records(validated_df, self.feed)
        sort_order = LATEST_FIRST_NULLS_LAST if rule.only_if_newer else LATEST_FIRST
        return deduplicate_valid_items(validated_df, merge_key, sort_order)

    def _apply(
        self, staging_dir: Folder, rule: MergeRule, metadata: dict, silver_head: Commit
    ) -> Commit:
        """Upsert the staged rows into silver, skipping stale rows if ``only_if_newer`` is set."""
        staging_dir.make()
        count_before = self.silver.size(silver_head)
        source_df = self.silver.spark.read.schema(self.silver.spec.ddl(True)).parquet(
            staging_dir.path
        )
        if not rule.only_if_newer:
            counts = _merge_counts(
                count_before, metadata["rows"], self.silver.count_known(source_df)
            )
            return self.silver.publish(staging_dir, metadata | counts, silver_head)
        observation = Observation()
        target_df = self.silver.read(internal=True)
        upserts_df = compute_upserts(
            source_df, target_df, self.silver.spec.key, LATEST_FIRST_NULLS_LAST
        ).observe(
            observation, *aliased_exprs(rows="count(*)", updated="count_if(is_update)")
        )
        with staged(self.silver.staging, upserts_df.drop("is_update")) as upserts_dir:
            counts = _merge_counts(count_before, **observation.get)
            return self.silver.publish(upserts_dir, metadata | counts, silver_head)

    def _rule_for(self, commit: int) -> MergeRule:
        is_replay = commit in self.landing.head().notes.get(REPLAYS_KEY, ())
        return replace(self.rule, only_if_newer=True) if is_replay else self.rule

    def _pending_commits(self) -> range:
        first_pending = max(
            self.history.reached(self.name) + 1, 0 if self.landing.base else 1
        )
        return range(first_pending, self.landing.head().number + 1)


def replay_metadata(landing_head: Commit) -> dict:
    """Return metadata marking the next landing commit as a replay that cannot overwrite newer data."""
    return {
        REPLAYS_KEY: [*landing_head.notes.get(REPLAYS_KEY, ()), landing_head.number + 1]
    }


def _last_merged_commit(commit: Commit) -> int:
    """Return the last landing commit applied as of the given silver or quarantine commit."""
    return commit.notes.get(LANDING_COMMIT_KEY, -1)


def _merge_counts(before: int, rows: int, updated: int) -> dict[str, int]:
    sizes = dict.fromkeys(("size", "silver_rows"), before + rows - updated)
    return {
        "rows": rows,
        "rows_inserted": rows - updated,
        "rows_updated": updated,
        **sizes,
    }


def _fail_on_bad_records(validated_df: DataFrame, feed: Feed) -> None:
    """Raise on the first bad record to avoid a full scan of a blocked backlog on every run."""
    detail_columns = (
        "reason",
        "ingestion_id",
        "region",
        "position",
        "column_name",
        "bad_value",
    )
    if (
        bad_record := rejected_rows(validated_df, feed)
        .selectExpr(*detail_columns)
        .head()
    ):
        details = (
            f"{name}={bad_record[name]}"
            for name in detail_columns
            if bad_record[name] is not None
        )
        raise BadRecordsError(", ".join(details))
