"""The process log: one row per merge run, opened as RUNNING and closed with its outcome."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import datetime

from trendmill.storage import specs
from trendmill.storage.warehouse import Warehouse

# The note logged when a run has no new data, and the result messages returned to merge callers.
IDLE_NOTE = "No new data in stream"
IDLE_MESSAGE = f"SUCCESS: {IDLE_NOTE}. Skipped."
MERGED_MESSAGE = "SUCCESS: Merged %s rows from stream."
FAILED_MESSAGE = "FAILED: %s"

ROWS_MERGED = "try_add(coalesce(rows_inserted, 0), coalesce(rows_updated, 0))"
# SQL equivalent of `ProcessLogEntry.message` for stored log rows.
RESULT_MESSAGE = f"""CASE
    WHEN status = 'SUCCESS' AND error_message = '{IDLE_NOTE}' THEN '{IDLE_MESSAGE}'
    WHEN status = 'SUCCESS' THEN format_string('{MERGED_MESSAGE}', {ROWS_MERGED})
    WHEN status = 'FAILED' THEN format_string('{FAILED_MESSAGE}', coalesce(error_message, ''))
END"""


class MergeFailedError(RuntimeError):
    """Raised when a required merge does not succeed."""


@dataclass(frozen=True)
class ProcessLogEntry:
    """One row of the process log."""

    procedure_name: str
    started_at: datetime
    log_id: int | None = None
    status: str = "RUNNING"
    rows_inserted: int = 0
    rows_updated: int = 0
    error_message: str | None = None
    completed_at: datetime | None = None

    @property
    def message(self) -> str:
        """The human-readable result of a completed run."""
        if self.status == "FAILED":
            return FAILED_MESSAGE % self.error_message
        if self.error_message == IDLE_NOTE:
            return IDLE_MESSAGE
        return MERGED_MESSAGE % (self.rows_inserted + self.rows_updated)

    def require_success(self) -> ProcessLogEntry:
        if self.status != "SUCCESS":
            raise MergeFailedError(f"{self.procedure_name} {self.message}")
        return self


class ProcessLog:
    """Records the runs of all merge procedures in a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(specs.PROCESS_LOG)
        self.clock = warehouse.clock

    def open(self, procedure_name: str) -> ProcessLogEntry:
        """Insert a RUNNING entry and return it with its assigned id."""
        return self._store(ProcessLogEntry(procedure_name, self.clock()))

    def close(self, entry: ProcessLogEntry, status: str, **outcome) -> ProcessLogEntry:
        """Update the entry with its outcome and end time, inserting a new row if it has no id."""
        return self._store(
            replace(entry, status=status, completed_at=self.clock(), **outcome)
        )

    def _store(self, entry: ProcessLogEntry) -> ProcessLogEntry:
        commit = self.table.put([asdict(entry)])
        return (
            entry
            if entry.log_id is not None
            else replace(entry, log_id=commit.notes["last_id"])
        )
