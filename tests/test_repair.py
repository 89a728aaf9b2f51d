"""Tests for repairing payloads stored as Python literals. The malformed payloads are synthetic."""

import json
import tracemalloc
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.made_up import (
    START,
    append_rows,
    landing_row,
    make_payload,
    make_video,
    write_tables,
)
from tests.stops import killed_before
from trendmill.feeds import VIDEOS
from trendmill.functions.literals import repair_batches, repaired_json
from trendmill.plans.refine import refine_with_repair
from trendmill.plans.repair import (
    repair_landing,
    repair_payloads,
    repaired_landing_spec,
    requeue_repairable,
    requeue_quarantined,
)
from trendmill.streaming.merge import SilverMerge

SAMPLE_PAYLOAD = make_payload(
    [make_video("a", None, title='it\'s "True" \\ None\n\xa0😀', live=False)]
)
CANONICAL_JSON = json.dumps(
    SAMPLE_PAYLOAD, ensure_ascii=False, sort_keys=True, separators=(",", ":")
)


def test_malformed_payloads_are_repaired_or_marked_unusable(spark, tmp_path):
    payloads = [
        json.dumps(SAMPLE_PAYLOAD),
        repr(SAMPLE_PAYLOAD),
        ascii(SAMPLE_PAYLOAD),
        repr(SAMPLE_PAYLOAD)[:-1],
        "",
    ]
    tables = write_tables(
        tmp_path,
        landing_videos=map(landing_row, payloads),
        landing_categories=[landing_row('{"a": 1, "a": 2}')],
    )
    assert_same_rows(
        repair_payloads(spark, tables)
        .select("feed", "state", "repaired_json")
        .collect(),
        [("videos", "repaired", CANONICAL_JSON), ("videos", "unusable", None)] * 2
        + [("categories", "unusable", None)],
    )


def test_large_batch_is_repaired_with_bounded_memory():
    payloads = pa.array([repr({"a": "😀" + "x" * 20_000}), None, "{cut"] * 1000)
    tracemalloc.start()
    try:
        chunk_stats = [
            (len(chunk), chunk.nbytes) for chunk in repair_batches(iter([payloads]))
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    row_counts, byte_sizes = zip(*chunk_stats, strict=True)
    assert (
        sum(row_counts) == len(payloads)
        and peak_bytes + max(byte_sizes) < payloads.nbytes / 4
    )


def test_chunked_output_stays_aligned_with_input_rows(spark):
    literal_expr = "concat('{\"n\": ', id, ', \"a\": \"', repeat('x', 30000), '\",}')"
    df = spark.range(0, 100, 1, 1).selectExpr(
        "id", f"IF(id % 3 = 0, NULL, {literal_expr}) AS text"
    )
    actual = df.select("id", repaired_json(df.text)).collect()
    assert [(n, text and json.loads(text)["n"]) for n, text in actual] == [
        (n, n if n % 3 else None) for n in range(100)
    ]


@pytest.mark.parametrize("table", ["unusable_videos", "repaired_videos"])
def test_restarted_repair_processes_each_row_exactly_once(warehouse, table):
    valid_json = json.dumps(SAMPLE_PAYLOAD, indent=1)
    append_rows(warehouse.landing(VIDEOS), landing_row(valid_json), landing_row("{cut"))
    with killed_before(table):
        repair_landing(warehouse, VIDEOS)
    append_rows(
        warehouse.landing(VIDEOS),
        landing_row(repr(SAMPLE_PAYLOAD)),
        landing_row("{also cut"),
    )
    for _ in range(2):
        assert repair_landing(warehouse.reopened(), VIDEOS).count() == 3
    repaired_df = warehouse.table(repaired_landing_spec(VIDEOS)).read()
    assert_same_rows(
        repaired_df.select("raw_json").collect(), [(valid_json,), (CANONICAL_JSON,)]
    )


def test_requeued_payloads_are_upserted_without_overwriting_newer_rows(spark, tmp_path):
    def make_literal_row(items: list, days: int) -> dict:
        return landing_row(repr(make_payload(items, START + timedelta(days=days))))

    rows = [
        landing_row([make_video("kept", 1), make_video("updated", 1)]),
        make_literal_row(
            [
                make_video("kept", 0),
                make_video("added", 0),
                make_video("bad", "x"),
                make_video(None),
            ],
            -1,
        ),
        make_literal_row([make_video("updated", 2)], 1),
        landing_row("{'cut"),
    ]
    silver_df = requeue_quarantined(
        spark, write_tables(tmp_path, landing_videos=rows * 2)
    )
    views_df = silver_df.select("song_id", "song_view_count")
    assert_same_rows(views_df.collect(), [("kept", 1), ("updated", 2), ("added", 0)])


def test_requeue_is_idempotent(warehouse):
    merge = SilverMerge(warehouse, VIDEOS)
    append_rows(merge.landing, landing_row(repr(SAMPLE_PAYLOAD)), landing_row("{cut"))
    merge.call()
    assert [requeue_repairable(merge), requeue_repairable(merge)] == [1, 0]
    requeued_df = merge.pending().select("ingestion_timestamp", "raw_json")
    assert_same_rows(requeued_df.collect(), [("2025-03-01 00:00:00", CANONICAL_JSON)])


@pytest.mark.parametrize("run", [SilverMerge.call, SilverMerge.catch_up])
def test_default_merge_does_not_overwrite_newer_rows_with_requeued_payloads(
    warehouse, run
):
    merge = SilverMerge(warehouse, VIDEOS)
    old_time = START - timedelta(days=5)
    literal_row = landing_row(
        repr(make_payload([make_video("a"), make_video("b")], old_time))
    )
    append_rows(
        merge.landing, landing_row([make_video("a"), make_video("late")]), literal_row
    )
    run(merge)
    requeue_repairable(merge)
    append_rows(merge.landing, landing_row([make_video("late")], old_time))
    run(merge)
    ingestion_times_df = merge.silver.read().select("song_id", "ingestion_time")
    assert_same_rows(
        ingestion_times_df.collect(),
        [("a", START), ("b", old_time), ("late", old_time)],
    )
