"""Keyed tables that support upserts."""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.storage.commits import (
    COMMIT_COLUMN,
    Commit,
    ConcurrentWriteError,
    staged,
)
from trendmill.storage.folder import Folder
from trendmill.storage.tables import Table


class KeyedTable(Table):
    """A merge-on-read table where the latest write of a key replaces that key's earlier rows.

    The table consists of a *snapshot* (initially the base table) and the *changes* since the last
    commit that the snapshot covers. An upsert writes only its input rows, so its cost does not grow
    with the table. A read anti-joins the snapshot to the changed keys, then unions the changes.
    """

    def upsert(
        self,
        rows: DataFrame,
        metadata: Mapping | None = None,
        after: Commit | None = None,
    ) -> Commit:
        """Insert ``rows``, replacing any existing rows with the same key."""
        with self._lock:
            after = after or self.head()
            if not after.number and not self.base:
                return self.replace(rows, metadata, after)
            return self._write(rows, metadata or {}, after)

    def replace(
        self,
        rows: DataFrame,
        metadata: Mapping | None = None,
        after: Commit | None = None,
    ) -> Commit:
        """Overwrite the table with ``rows``."""
        after = after or self.head()
        return self._write(rows, {**(metadata or {}), "covers": after.number}, after)

    def publish(self, staged_dir: Folder, metadata: Mapping, after: Commit) -> Commit:
        """Like `Table.publish`, but concurrent compactions change no rows and do not conflict."""
        while _last_change_commit(head := self.head()) == _last_change_commit(after):
            overrides = {"covers": head.number} if "covers" in metadata else {}
            with suppress(ConcurrentWriteError):
                return self._follow(
                    head,
                    staged_dir,
                    {**metadata, **overrides, "last_change": head.number + 1},
                )
        raise ConcurrentWriteError(f"Another writer changed {self.folder.path}")

    def compact(self) -> Commit:
        """Merge the snapshot and changes into a new snapshot, so reads become plain scans again.

        Changes committed concurrently still apply on top of the new snapshot. If another snapshot
        is committed first, this one is discarded.
        """
        start_head = self.head()
        snapshot, changes = _active_commits(start_head)
        if not changes:
            return start_head
        with staged(
            self.staging, self._rows(start_head), self.spec.layout
        ) as staged_dir:
            while _active_commits(head := self.head())[0] == snapshot:
                metadata = {"covers": start_head.number, "size": head.notes.get("size")}
                with suppress(ConcurrentWriteError):
                    return self._follow(head, staged_dir, metadata)
        return head

    def size(self, head: Commit) -> int:
        """Return the row count as of a commit, using the commit metadata when available."""
        recorded_count = head.notes.get("size")
        return self._rows(head).count() if recorded_count is None else recorded_count

    def count_known(self, rows: DataFrame) -> int:
        """Count the distinct keys of ``rows`` already in the table, scanning only key columns."""
        key_columns, (snapshot, changes) = list(self.spec.key), _active_commits(
            self.head()
        )
        all_versions_df = self.written([snapshot, *changes])
        return (
            all_versions_df.selectExpr(*key_columns)
            .join(rows, key_columns, "semi")
            .distinct()
            .count()
        )

    def superseded(self) -> list[str]:
        last_covered = self.head().notes.get("covers", 0)
        return [
            self._commits[n].path for n in self._commits.numbers() if n <= last_covered
        ]

    def _follow(self, head: Commit, staged_dir: Folder, metadata: Mapping) -> Commit:
        if "covers" not in metadata:
            return super().publish(staged_dir, metadata, head)
        commit = super().publish(
            staged_dir, {**metadata, "snapshot": head.number + 1}, head
        )
        if self.entry.exists():
            self.register()
            self.entry.refresh()
        return commit

    def _rows(self, head: Commit) -> DataFrame:
        snapshot, changes = _active_commits(head)
        snapshot_df = self.written([snapshot])
        if not changes:
            return snapshot_df
        changes_df = self.written(changes)
        snapshot_df = snapshot_df.alias("kept").join(
            changes_df.alias("changed"), F.expr(self._same_key), "anti"
        )
        if len(changes) > 1:
            ranked_df = self.written(changes, numbered=True).selectExpr(
                "*", f"{self._age} AS _age"
            )
            changes_df = ranked_df.where("_age = 1").drop("_age", COMMIT_COLUMN)
        return snapshot_df.union(changes_df)

    def _current_rows_sql(self) -> str:
        metadata = self.head().notes
        snapshot = metadata.get("snapshot", 0)
        last_covered = metadata.get("covers", 0)
        changes_sql = f"(SELECT * FROM stored WHERE {COMMIT_COLUMN} > {last_covered} AND {COMMIT_COLUMN} <> {snapshot})"
        return f"""
            SELECT *, 1 AS _age FROM (SELECT * FROM stored WHERE {COMMIT_COLUMN} = {snapshot}) AS kept
            ANTI JOIN {changes_sql} AS changed ON {self._same_key}
            UNION ALL
            SELECT * FROM (SELECT *, {self._age} AS _age FROM {changes_sql}) WHERE _age = 1"""

    @property
    def _same_key(self) -> str:
        equality_op = "<=>" if self.spec.null_keys_match else "="
        return " AND ".join(
            f"kept.{name} {equality_op} changed.{name}" for name in self.spec.key
        )

    @property
    def _age(self) -> str:
        """SQL window expression that ranks each key's changes, with 1 for the latest."""
        partition_exprs = list(self.spec.key)
        if not self.spec.null_keys_match:
            null_key_condition = " OR ".join(
                f"{name} IS NULL" for name in self.spec.key
            )
            partition_exprs.append(f"IF({null_key_condition}, {COMMIT_COLUMN}, NULL)")
        return f"rank() OVER (PARTITION BY {', '.join(partition_exprs)} ORDER BY {COMMIT_COLUMN} DESC)"


def _active_commits(head: Commit) -> tuple[int, Sequence[int]]:
    """Return the commit numbers of the snapshot and of the changes to apply on top of it."""
    snapshot = head.notes.get("snapshot", 0)
    last_covered = head.notes.get("covers", 0)
    return snapshot, [
        number
        for number in range(last_covered + 1, head.number + 1)
        if number != snapshot
    ]


def _last_change_commit(head: Commit) -> int:
    return head.notes.get("last_change", 0)
