"""Day-partitioned tables with atomic partition overwrites."""

from collections.abc import Callable, Container, Mapping

from pyspark.sql import DataFrame

from trendmill.storage.commits import COMMIT_COLUMN, Commit, staged
from trendmill.storage.conform import conform_to_spec
from trendmill.storage.folder import Folder
from trendmill.storage.tables import Table


class DailyTable(Table):
    """A table where each write overwrites only the day partitions present in its data.

    This works like Spark's dynamic partition overwrite, but is atomic across partitions. Reads scan
    only the latest folder for each day, regardless of the number of commits.
    """

    def replace_days(self, df: DataFrame, metadata: Mapping, after: Commit) -> Commit:
        """Overwrite the day partitions in ``df``; fail if the table has changed since ``after``."""
        return self._write(df, metadata, after)

    def add_to_days(
        self,
        df: DataFrame,
        merge_func: Callable[[DataFrame], DataFrame],
        metadata: Mapping,
        after: Commit,
    ) -> Commit:
        """Add rows to their day partitions.

        If any of those partitions exist, apply ``merge_func`` to the union of new and stored rows.
        """
        df = conform_to_spec(df, self.spec, self._clock())
        with staged(self.staging, df, self.spec.layout) as staged_dir:
            overlapping_days = _days(after).keys() & staged_dir.partitions(
                self.spec.partition
            )
            if not overlapping_days:
                return self.publish(staged_dir, metadata, after)
            new_df = self.spark.read.schema(df.schema).parquet(staged_dir.path)
            return self._write(
                merge_func(new_df.unionByName(self.read_days(overlapping_days, after))),
                metadata,
                after,
            )

    def days_written(self, commits: Container[int]) -> set[str]:
        """Return the days whose latest version was written by one of ``commits``."""
        return {day for day, number in _days(self.head()).items() if number in commits}

    def read_days(self, days: Container[str], head: Commit | None = None) -> DataFrame:
        """Read the given days, including internal columns, without listing other partitions."""
        day_commits = _days(head or self.head()).items()
        paths = [
            (self._commits[n] / f"{self.spec.partition}={d}").path
            for d, n in day_commits
            if d in days
        ]
        return self._scan(paths) if paths else self.written([])

    def publish(self, staged_dir: Folder, metadata: Mapping, after: Commit) -> Commit:
        updated_days = dict.fromkeys(
            staged_dir.partitions(self.spec.partition), after.number + 1
        )
        return super().publish(
            staged_dir, {**metadata, "days": _days(after) | updated_days}, after
        )

    def superseded(self) -> list[str]:
        latest_commit_by_day = _days(self.head())
        return [
            folder.path
            for number in self._commits.numbers()
            for day, folder in self._commits[number]
            .partitions(self.spec.partition)
            .items()
            if number < latest_commit_by_day.get(day, 0)
        ]

    def _rows(self, head: Commit) -> DataFrame:
        return self.read_days(_days(head), head)

    def _current_rows_sql(self) -> str:
        day_column = self.spec.partition
        latest_sql = f"SELECT {day_column}, max({COMMIT_COLUMN}) AS {COMMIT_COLUMN} FROM stored GROUP BY {day_column}"
        return f"SELECT * FROM stored SEMI JOIN ({latest_sql}) USING ({day_column}, {COMMIT_COLUMN})"


def _days(head: Commit) -> dict[str, int]:
    """Map each day partition to the number of the commit that last wrote it."""
    return head.notes.get("days", {})
