"""Schema definitions for the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from trendmill.feeds import FEEDS, VIDEOS, Feed
from trendmill.functions.text import quoted_name, string_literal

TIME = "timestamp_ntz"
# Sentinel column default that resolves to the warehouse clock's time on each write.
NOW = "now"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition.

    ``default`` is the SQL expression used when a write omits the column. ``internal`` columns are
    hidden from reads by default.
    """

    name: str
    data_type: str = "string"
    comment: str = ""
    required: bool = False
    default: str = "NULL"
    internal: bool = False

    def ddl(self, typed: bool = True) -> str:
        comment = f" COMMENT {string_literal(self.comment)}" if self.comment else ""
        return f"{quoted_name(self.name)} {self.data_type if typed else ''}{comment}"


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Rows without an ``identity`` value are assigned increasing IDs. ``partition`` names the
    partition column; with ``whole_days``, a write overwrites the daily partitions it touches. A
    table with a ``key`` is updated by upserts, in which null keys never match unless
    ``null_keys_match`` is set. All other tables are append-only.
    """

    layer: str
    name: str
    comment: str
    columns: tuple[ColumnSpec, ...]
    identity: str | None = None
    partition: str | None = None
    whole_days: bool = False
    key: tuple[str, ...] = ()
    null_keys_match: bool = False

    @property
    def layout(self) -> list[str]:
        """The table's partition columns."""
        return [self.partition] if self.partition else []

    def visible(self, internal: bool = False) -> list[ColumnSpec]:
        return [column for column in self.columns if internal or not column.internal]

    def names(self, internal: bool = False) -> list[str]:
        return [column.name for column in self.visible(internal)]

    def ddl(self, internal: bool = False) -> str:
        return ", ".join(column.ddl() for column in self.visible(internal))


def nullable_columns(**data_types: str) -> tuple[ColumnSpec, ...]:
    """Build nullable column specs without comments or defaults."""
    return tuple(ColumnSpec(name, data_type) for name, data_type in data_types.items())


def daily_table_spec(
    layer: str, name: str, comment: str, columns: Iterable[ColumnSpec]
) -> TableSpec:
    """Build a spec partitioned by an internal ``day`` column, where writes overwrite whole days."""
    day_column = ColumnSpec("day", "date", internal=True)
    return TableSpec(
        layer, name, comment, (*columns, day_column), partition="day", whole_days=True
    )


def bronze(feed: Feed) -> TableSpec:
    count_columns = (
        [ColumnSpec(feed.count_column, "int", "Items listed")]
        if feed.count_column
        else []
    )
    return TableSpec(
        "bronze",
        f"bronze_{feed.name}",
        f"Every loaded response of the {feed.name} feed, whole; repeats are kept",
        (
            ColumnSpec(
                "ingestion_id", comment="Run that fetched the response", required=True
            ),
            ColumnSpec("region", comment="Country that was asked for", required=True),
            ColumnSpec("ingestion_timestamp", TIME, "Start of the run", required=True),
            ColumnSpec("raw_json", comment="The stamped response", required=True),
            *count_columns,
            ColumnSpec("source", comment="API that answered"),
            ColumnSpec("created_at", TIME, "When the row was stored", default=NOW),
            ColumnSpec("created_day", "date", default="created_at", internal=True),
        ),
        partition="created_day",
    )


def compact_bronze_spec(feed: Feed) -> TableSpec:
    bronze_spec = bronze(feed)
    return replace(
        bronze_spec,
        name=f"{bronze_spec.name}_compact",
        comment=f"Each distinct response of the {feed.name} feed once",
        columns=(
            *bronze_spec.columns,
            ColumnSpec("copies", "bigint", "Times it was loaded"),
        ),
        key=("ingestion_id", "region", "ingestion_timestamp", "raw_json"),
    )


def landing(
    source_table: str, columns: Iterable[str], feed: Feed | None = None
) -> TableSpec:
    """Build the spec for a source table's landing copy, with every column typed as string.

    If the source holds a ``feed``, that feed's merge reads from this table.
    """
    return TableSpec(
        "landing",
        f"landing_{feed.name}" if feed else f"landed_{source_table}",
        f"All-text copy of {f'the {feed.name} feed' if feed else source_table}",
        tuple(ColumnSpec(name) for name in columns),
    )


def feed_landing(feed: Feed) -> TableSpec:
    return landing(bronze(feed).name, bronze(feed).names(), feed)


def silver(feed: Feed, key: tuple[str, ...] = ()) -> TableSpec:
    """Build the spec for a feed's current state. A non-default key gets a separate table."""
    key = key or (feed.key,)
    suffix = "" if key == (feed.key,) else "_by_" + "_and_".join(key)
    return TableSpec(
        "silver",
        f"silver_{feed.name}{suffix}",
        f"Latest merged state of the {feed.name} feed, one row per {' and '.join(key)}",
        (
            *(
                ColumnSpec(field.name, field.data_type, field.comment)
                for field in feed.fields
            ),
            ColumnSpec(
                "position", "int", "Place of the item in its list", internal=True
            ),
        ),
        key=key,
    )


def quarantine(name: str) -> TableSpec:
    return TableSpec(
        "quarantine",
        name,
        "Records that were set aside, one row per problem",
        nullable_columns(
            feed="string",
            ingestion_id="string",
            region="string",
            created_at="string",
            reason="string",
            position="int",
            column_name="string",
            bad_value="string",
            raw_record="string",
        ),
    )


RUN_SETTINGS = TableSpec(
    "bronze",
    "run_settings",
    "Ingestion runs that wait to be loaded; a null list means the default",
    nullable_columns(started_at=TIME, region_list="string", table_list="string"),
)

API_RESPONSES = TableSpec(
    "bronze",
    "api_responses",
    "Recorded answers of the API, not stamped yet",
    nullable_columns(
        started_at=TIME,
        feed="string",
        region="string",
        status="string",
        raw_json="string",
        error="string",
    ),
)

API_CALLS = TableSpec(
    "bronze",
    "api_calls",
    "The request log of a gateway in front of the API",
    nullable_columns(
        call_id="bigint",
        feed="string",
        region="string",
        http_status="int",
        latency_ms="double",
        cached="boolean",
        body_head="binary",
        retry_at=TIME,
        created_at=TIME,
    ),
)

ACCEPTED_RUNS = TableSpec(
    "bronze",
    "accepted_runs",
    "Ingestion runs that were begun, finished or not",
    (ColumnSpec("started_at", TIME, required=True), ColumnSpec("region_list")),
)

FETCH_OUTCOMES = TableSpec(
    "bronze",
    "fetch_outcomes",
    "What each request to the API brought, failures included",
    (
        *nullable_columns(
            started_at=TIME,
            feed="string",
            region="string",
            status="string",
            item_count="int",
            error="string",
            raw_json="string",
            http_status="int",
            reason="string",
            message="string",
        ),
        ColumnSpec("feed_folder", default="feed", internal=True),
    ),
    partition="feed_folder",
)

INGESTION_AUDIT = TableSpec(
    "bronze",
    "ingestion_audit",
    "One row per finished ingestion run",
    (
        ColumnSpec("id", "bigint", required=True),
        ColumnSpec("ingestion_id", required=True),
        ColumnSpec("started_at", TIME, required=True),
        ColumnSpec("completed_at", TIME),
        ColumnSpec("total_regions", "int"),
        ColumnSpec("success_count", "int", "Successful video fetches"),
        ColumnSpec("failed_count", "int", "Failed video fetches"),
        ColumnSpec("status", comment="SUCCESS or PARTIAL_SUCCESS"),
        ColumnSpec("error_details", comment="Load counts as a JSON object"),
        ColumnSpec("created_at", TIME, default=NOW),
    ),
    identity="id",
)

SYNC_LEDGER = TableSpec(
    "bronze",
    "sync_watermark",
    "One row per table and sync attempt",
    (
        ColumnSpec("id", "bigint", required=True),
        ColumnSpec("table_name", required=True),
        ColumnSpec("last_sync_time", TIME, "Mark before the attempt"),
        ColumnSpec(
            "current_sync_time", TIME, "Mark the attempt aimed at", required=True
        ),
        ColumnSpec("records_synced", "bigint", default="0"),
        ColumnSpec("status", comment="SUCCESS or FAILED", default="'SUCCESS'"),
        ColumnSpec("error_message"),
        ColumnSpec("created_at", TIME, default=NOW),
        ColumnSpec("updated_at", TIME, default=NOW),
    ),
    identity="id",
)

PROCESS_LOG = TableSpec(
    "silver",
    "process_log",
    "One row per call of a merge procedure",
    (
        ColumnSpec("log_id", "bigint", "Increasing number of the call", required=True),
        ColumnSpec("procedure_name", comment="Merge that was called"),
        ColumnSpec(
            "status", comment="RUNNING until the call ends, then SUCCESS or FAILED"
        ),
        ColumnSpec("rows_inserted", "bigint", "Rows with a key that silver lacked"),
        ColumnSpec("rows_updated", "bigint", "Rows that replaced a silver row"),
        ColumnSpec("error_message", comment="Why the call failed or did nothing"),
        ColumnSpec("started_at", TIME, "Start of the call"),
        ColumnSpec("completed_at", TIME, "End of the call"),
    ),
    identity="log_id",
    key=("log_id",),
)

MERGE_HISTORY = TableSpec(
    "silver",
    "merge_history",
    "One row per run of a merge that found rows, whether it succeeded or not",
    (
        ColumnSpec("task_name", comment="Merge that ran"),
        ColumnSpec("log_id", "bigint", "Its row in the process log"),
        ColumnSpec("status", comment="SUCCESS, or FAILED if the batch stayed pending"),
        ColumnSpec("landing_commit", "bigint", "Last landing commit in the batch"),
        ColumnSpec("oldest_created", comment="Smallest created_at in the batch"),
        ColumnSpec("input_rows", "bigint", "Landing rows in the batch"),
        ColumnSpec("set_aside", "bigint", "Payloads and items that went to quarantine"),
        ColumnSpec("rows_inserted", "bigint", "Rows with a key that silver lacked"),
        ColumnSpec("rows_updated", "bigint", "Rows that replaced a silver row"),
        ColumnSpec("silver_rows", "bigint", "Rows of silver after the run"),
        ColumnSpec("error_message", comment="Why the run failed"),
        ColumnSpec("started_at", TIME, "Start of the merge"),
    ),
    key=("log_id",),
)

CHART_HISTORY = daily_table_spec(
    "gold",
    "video_snapshots",
    "Every video on every chart: one row per region, run and video",
    (
        ColumnSpec("seen_at", TIME, "Start of the run"),
        ColumnSpec("position", "int", "Place on the chart, from 1"),
        *silver(VIDEOS).visible(),
    ),
)

LAYERS = {
    "bronze": "Responses as they were loaded, and the records of loads and syncs",
    "landing": "All-text copies of synced tables",
    "silver": "The latest typed state of each video and category, and the records of merges",
    "gold": "The chart history, the video catalog and the live views",
    "quarantine": "Records that could not be merged",
    "state": "What the tables of the other layers are computed from",
}

# Input tables that no job writes. They exist only if supplied to the warehouse.
INPUT_TABLES = (RUN_SETTINGS, API_RESPONSES, API_CALLS)

# Tables created during warehouse setup. Other tables are created on first write.
CORE_TABLES = (
    *map(bronze, FEEDS),
    INGESTION_AUDIT,
    SYNC_LEDGER,
    *map(silver, FEEDS),
    PROCESS_LOG,
)

SPECS_BY_NAME = {
    spec.name: spec
    for spec in (
        *CORE_TABLES,
        *map(feed_landing, FEEDS),
        RUN_SETTINGS,
        API_RESPONSES,
        API_CALLS,
        FETCH_OUTCOMES,
        MERGE_HISTORY,
    )
}
