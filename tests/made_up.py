"""Builders for small test tables. All values are synthetic, and invalid ones are intentional."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trendmill.storage import specs

START = datetime(2025, 3, 1)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with the named table's schema from dicts that may omit columns."""
    columns = specs.SPECS_BY_NAME[table_name].visible()
    schema = pa.schema(
        (column.name, ARROW_TYPES[column.data_type]) for column in columns
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, table_name: str, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), specs.SPECS_BY_NAME[table_name].ddl()
    )


def append_rows(table, *rows) -> None:
    """Append rows to a warehouse's bronze or landing table."""
    table.append(create_df(table.spark, table.spec.name, rows))


def write_tables(folder: Path, **tables) -> str:
    """Write each keyword argument's rows to ``NAME.parquet`` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_video(song_id, views=1, **snippet) -> dict:
    return {"id": song_id, "snippet": snippet, "statistics": {"viewCount": views}}


def make_payload(items, time: datetime | None = START, etag: str = "e") -> dict:
    metadata = (
        {"_pipeline_metadata": {"ingestion_timestamp": time.isoformat()}}
        if time
        else {}
    )
    return {"etag": etag, "kind": "list", "items": items, **metadata}


def make_bronze_row(
    content, time: datetime = START, region: str = "US", **columns
) -> dict:
    """Build a bronze row from ``content``: raw payload text, a payload dict or a list of items."""
    content = make_payload(content, time) if isinstance(content, list) else content
    return {
        "ingestion_id": f"{time:%Y%m%d_%H%M%S}",
        "region": region,
        "ingestion_timestamp": time,
        "raw_json": content if isinstance(content, str) else json.dumps(content),
        "created_at": time,
        **columns,
    }


def landing_row(content, time: datetime = START, region: str = "US", **columns) -> dict:
    return as_landed(make_bronze_row(content, time, region, **columns))


def as_landed(row: dict) -> dict:
    def to_string(value):
        return (
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else str(value)
        )

    return {name: to_string(value) for name, value in row.items() if value is not None}


class EdgeCaseTables:
    """Generate all test tables.

    Values are drawn from small pools so that ties, duplicates, nulls and invalid values are common.
    """

    REGIONS = ("US", "US", "GB", "DE", "us", "")
    IDS = (*(f"v{number}" for number in range(14)), "V1", "", " v1", "😀", "￿", 7, None)
    COUNTS = (0, 5, "5", "05", "70", 70, "-3", "5000000000", 900, "12000", None)
    BAD_COUNTS = (
        "1.2K",
        "",
        " 5",
        "+5",
        50.0,
        "9223372036854775808",
        True,
        [1],
        {"b": 1, "a": 2},
    )
    TIMES = (
        "2025-02-27T10:00:00Z",
        "2025-03-01 02:30:00.25",
        "2025-03-09T08:00:00+05:30",
        None,
    )
    BAD_TIMES = (
        "2025-02-30T00:00:00",
        "2025-03-01",
        "2025-03-01T24:00:00",
        "soon",
        20250301,
    )
    TEXTS = ("a", "A", "", 'it\'s "so" \\ True', "é\n日本", None)
    TAGS = (
        "pop",
        "Pop ",
        "\tPOP",
        "rock",
        "a, b",
        "É",
        "é",
        "",
        " ",
        "jazz",
        "😀",
        5,
        None,
        ["x"],
    )
    CATEGORIES = ("3", "03", "5", "7", "-1", "99", " 3", "x", "", None)
    CHANNELS = ("c1", "c1", "c2", "C2", "c-3", "", None)
    DURATIONS = (
        "PT4M",
        "PT239S",
        "PT20M",
        "PT20M1S",
        "P0D",
        "P1DT2H",
        "P",
        "PT",
        "P1DT",
        "4:13",
    )
    UNREADABLE = (
        "",
        "null",
        "[]",
        '{"items": [',
        '{"a":1, "a":2}',
        '{"items": []} x',
        "{'a': 1}",
    )

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        run_times = [
            START + timedelta(days=12, hours=6 * n, microseconds=n * 10)
            for n in range(5)
        ]
        list_settings = (None, "", " us,GB\t,,Us\n,zz", "DE", " , ")
        return write_tables(
            folder,
            run_settings=[
                {
                    "started_at": run_time,
                    "region_list": regions,
                    "table_list": self.pick(*list_settings),
                }
                for run_time, regions in zip(run_times, list_settings, strict=True)
            ],
            api_responses=self.with_repeats(
                self.response(run_time, feed, region)
                for run_time in run_times
                for feed in ("videos", "categories", "Videos")
                for region in ("US", "GB", "DE", "gb")
            ),
            api_calls=map(self.api_call, range(20)),
            bronze_videos=(videos := self.envelopes(self.video_item, 90)),
            bronze_categories=(categories := self.envelopes(self.category_item, 60)),
            landing_videos=self.landed(videos),
            landing_categories=self.landed(categories),
            silver_videos=map(
                self.silver_video, [None, "V1", *(f"v{n}" for n in range(6, 60))]
            ),
            silver_categories=[
                {"category_id": category_id, "category_title": self.pick(*self.TEXTS)}
                for category_id in (None, 3, 5, -1)
            ],
            ingestion_audit=map(self.audit_row, range(-3, 30)),
            sync_watermark=map(self.ledger_row, self.random.sample(range(500), 80)),
            process_log=map(self.log_row, range(80)),
        )

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, common_values, rare_values):
        return self.pick(
            *(rare_values if self.random.random() < 0.05 else common_values)
        )

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_size))]

    def with_repeats(self, rows) -> list:
        return [row for row in rows for _ in range(self.pick(1, 1, 1, 2))]

    def time(self) -> datetime:
        return START + timedelta(
            days=self.pick(1, 2, 3, 8, 9),
            hours=self.pick(0, 2.5, 13, 18),
            microseconds=self.pick(0, 0, 1),
        )

    def video_item(self):
        snippet = {
            "title": self.mostly(self.TEXTS, [{"z": [1], "a": None}, 12, False]),
            "tags": self.mostly(
                [self.some(lambda: self.pick(*self.TAGS), 5)], ['["x"]', {}, None]
            ),
            "channelId": self.pick(*self.CHANNELS),
            "categoryId": self.pick(*self.CATEGORIES, 5),
            "publishedAt": self.mostly(self.TIMES, self.BAD_TIMES),
            "thumbnails": {"medium": {"width": 320, "height": 180}, "default": {}},
            "Title": "another key",
        }
        count_fields = ("viewCount", "likeCount", "commentCount")
        counts = {
            name: self.mostly(self.COUNTS, self.BAD_COUNTS) for name in count_fields
        }
        item = {"id": self.pick(*self.IDS), "snippet": snippet, "statistics": counts}
        return self.mostly(
            [item], [{**item, "snippet": "text"}, {"id": "v1"}, None, 3, []]
        )

    def category_item(self):
        assignable = self.mostly(
            (True, False, "true", "false", None), ("TRUE", 1, "maybe")
        )
        snippet = {
            "title": self.pick("Music", "Music", "music", None),
            "assignable": assignable,
        }
        return {"id": self.pick(*self.CATEGORIES, 5), "snippet": snippet}

    def payload_text(self, make_item, metadata) -> str:
        payload = {
            "items": self.mostly([self.some(make_item, 8)], [None, {"id": "v1"}, "[]"]),
            "etag": self.pick("e", "f", "F") + str(self.random.random()),
            "_pipeline_metadata": self.pick(
                *[metadata] * 8, None, 5, {"ingestion_timestamp": "x"}
            ),
        }
        text = json.dumps(
            payload, indent=self.pick(None, 1), ensure_ascii=self.pick(True, False)
        )
        return self.mostly([text], [*self.UNREADABLE, repr(payload), text + "}"])

    def envelopes(self, make_item, count: int) -> list[dict]:
        def make_row() -> dict:
            time = self.time()
            region = self.pick(*self.REGIONS)
            metadata = {
                "ingestion_id": f"{time:%Y%m%d_%H%M%S}",
                "region": self.mostly([region], ["FR", None]),
                "ingestion_timestamp": time.isoformat(),
            }
            return make_bronze_row(
                self.payload_text(make_item, metadata),
                time,
                region,
                video_count=self.pick(0, 3, 4, None),
                source=self.pick("api", None),
            )

        rows = self.with_repeats(make_row() for _ in range(count))
        late_or_null_times = (None, datetime(2025, 3, 13), datetime(2025, 3, 14))
        return [
            {**row, "created_at": self.mostly([self.time()], late_or_null_times)}
            for row in rows
        ]

    def landed(self, bronze_rows: list[dict]) -> list[dict]:
        timestamps = (
            "2025-03-02 10:00:00",
            "2025-03-04 00:00:00",
            "2025-03-04 09:00:00",
            "",
            None,
        )
        return [
            {
                **as_landed(row),
                "created_at": self.pick(*timestamps),
                "raw_json": row["raw_json"] + self.mostly([""], [" "]),
            }
            for row in bronze_rows
            if self.random.random() < 0.8
        ]

    def response(self, started_at: datetime, feed: str, region: str) -> dict:
        make_item = self.category_item if feed == "categories" else self.video_item
        # The API keys in these error messages are fake.
        errors = (
            None,
            "HTTP 403 for /v?key=MADE-UP_1&key=2&monkey=3",
            "?key=A " + "😀" * 1500,
        )
        return {
            "started_at": started_at,
            "feed": feed,
            "region": region,
            "status": self.pick("success", "success", "success", "failed", "SUCCESS"),
            "raw_json": self.mostly(
                [self.payload_text(make_item, {"region": "old"})], [None]
            ),
            "error": self.pick(*errors),
        }

    def api_call(self, index: int) -> dict:
        return {
            "call_id": index - 2,
            "feed": self.pick("videos", None),
            "http_status": self.pick(200, 429, 500, None),
            "latency_ms": self.pick(250.0, 0.001, float("nan"), -1.5, None),
            "cached": self.pick(True, False, None),
            "body_head": self.pick(b"", b"a\xffb", "~1�~".encode(), b"\xf0\x9f", None),
            "created_at": self.pick(
                self.time(), START - timedelta(microseconds=1), None
            ),
        }

    def silver_video(self, song_id: str | None) -> dict:
        tags = json.dumps(self.some(lambda: self.pick(*self.TAGS, song_id), 6))
        links = self.some(
            lambda: f"/channel/{self.pick('c1', 'c_9', 'k', '', song_id)}", 2
        )
        return {
            "song_id": song_id,
            "ingestion_id": self.pick("20250302_000000", None),
            "region": self.pick(*self.REGIONS, None),
            "song_tags": self.pick(*[tags] * 9, tags + "]", '"pop"', "pop", None),
            "title": self.pick(*self.TEXTS),
            "channel_id": self.pick(*self.CHANNELS, song_id, song_id),
            "category_id": self.pick(*self.CATEGORIES),
            "song_desc": self.pick(None, None, self.pick("", " é").join(links)),
            "channel_title": self.pick(*self.TEXTS),
            "song_default_language": self.pick("en-GB", "EN", "-x", "", None),
            "song_like_count": self.pick(0, 4, -1, None),
            "song_view_count": self.pick(0, 5, 5, -2, 5_000_000_000, None),
            "song_comment_count": self.pick(0, 2, 30, None),
            "song_duration": self.pick(*self.DURATIONS, None),
            "ingestion_time": self.pick(self.time(), START - timedelta(days=20), None),
        }

    def audit_row(self, row_id: int) -> dict:
        count_fields = ("trending_loaded", "categories_loaded")
        reported_counts = {name: self.pick(0, 2, "2", 2.0) for name in count_fields}
        return {
            "id": row_id,
            "ingestion_id": self.pick("a", "b"),
            "started_at": self.pick(self.time(), START - timedelta(days=row_id % 4)),
            "error_details": self.pick(
                *[json.dumps(reported_counts)] * 5, "{}", "é", None
            ),
            "created_at": self.pick(self.time(), None),
        }

    def ledger_row(self, row_id: int) -> dict:
        table_name = self.pick(
            "bronze_videos", "bronze_categories", "Bronze_Videos", "other"
        )
        offset = timedelta(days=6)
        return {
            "id": row_id,
            "table_name": table_name,
            "last_sync_time": self.pick(
                self.time() - offset, self.time() - offset, None
            ),
            "current_sync_time": self.time() - offset,
            "records_synced": self.pick(0, 7, None),
            "status": self.pick(
                "SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "success", None
            ),
            "error_message": self.pick(*self.TEXTS),
            "updated_at": self.pick(self.time(), None),
        }

    def log_row(self, log_id: int) -> dict:
        return {
            "log_id": log_id,
            "procedure_name": self.pick("merge_videos", None),
            "status": self.pick(*["SUCCESS"] * 4, "FAILED", "RUNNING", "success", None),
            "rows_inserted": self.pick(0, 3, None),
            "rows_updated": self.pick(2, None),
            "error_message": self.pick(
                "No new data in stream", "100% full", None, None
            ),
            "started_at": self.pick(self.time(), self.time(), None),
            "completed_at": self.pick(self.time(), self.time(), None),
        }
