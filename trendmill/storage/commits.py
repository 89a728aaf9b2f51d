"""Atomic commits for Spark writes.

Spark writes to a staging folder, and a single rename publishes it as the table's next ``commit=N``.
Published files are immutable, so batch and streaming readers never see a partial write. Each commit
carries metadata (``notes``), such as source offsets. The same rename publishes both data and
metadata, so a restarted job knows exactly what it has already processed.

The file system must support atomic folder renames, which streaming checkpoints also require.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from trendmill.runtime import write_parquet
from trendmill.storage.folder import Folder

COMMIT_KEY = "commit"
METADATA_FILE = "_notes.json"
# Column for a row's commit number, and the expression that extracts it from the file path.
COMMIT_COLUMN = "_commit"
FILE_COMMIT_EXPR = (
    rf"CAST(regexp_extract(_metadata.file_path, r'.*/{COMMIT_KEY}=(\d+)/') AS BIGINT)"
)
# Column for a row's file path and row index, which are stable across scans.
ROW_LOCATION_COLUMN = "_stored_at"
ROW_LOCATION_EXPR = "struct(_metadata.file_path, _metadata.row_index)"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table first. No part of this write was published."""


@dataclass(frozen=True)
class Commit:
    """A published write. ``notes`` inherits earlier commits' metadata unless overridden."""

    number: int = 0
    notes: Mapping = field(default_factory=dict)

    @property
    def rows(self) -> int | None:
        """The number of rows written, if the writer counted them."""
        return self.notes.get("rows")


class CommitLog:
    """A log of sequentially numbered commit folders under ``folder``."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._known = Commit()

    def __getitem__(self, number: int) -> Folder:
        return self.folder / f"{COMMIT_KEY}={number}"

    def numbers(self) -> list[int]:
        return sorted(map(int, self.folder.partitions(COMMIT_KEY)))

    def get(self, number: int) -> Commit:
        return (
            Commit(number, self[number].read_json(METADATA_FILE))
            if number
            else Commit()
        )

    def head(self) -> Commit:
        """Return the latest commit (commit 0 if none), searching forward from the cached head."""
        head = self._known
        number = (
            head.number
            if self[head.number].exists()
            else max(self.numbers(), default=0)
        )
        while self[number + 1].exists():
            number += 1
        if head.number != number:
            head = self._known = self.get(number)
        return head

    def publish(self, staged_dir: Folder, after: Commit, metadata: Mapping) -> Commit:
        """Publish ``staged_dir`` as the commit following ``after``; fail if that commit exists."""
        commit = Commit(
            after.number + 1, {**after.notes, "rows": None, "size": None, **metadata}
        )
        staged_dir.write_json(METADATA_FILE, commit.notes)
        if not after.number:
            self.folder.make()
        try:
            staged_dir.rename(self[commit.number])
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another writer changed {self.folder.path}"
            ) from error
        self._known = commit
        return commit


@contextmanager
def staged(
    staging: Folder, rows: DataFrame, partition_columns: Sequence[str] = ()
) -> Iterator[Folder]:
    """Write ``rows`` to a temporary folder, optionally partitioned, and yield it for publishing."""
    with staging.draft() as staged_dir:
        write_parquet(rows, staged_dir.path, partition_columns)
        yield staged_dir
