"""Tests for merging landing into silver. The malformed payloads are synthetic test data."""

import os
from datetime import timedelta
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.made_up import (
    START,
    make_bronze_row,
    append_rows,
    landing_row,
    make_payload,
    make_video,
)
from tests.stops import killed_before
from trendmill.feeds import CATEGORIES, VIDEOS
from trendmill.monitoring.backlog import backlog, preview
from trendmill.monitoring.merges import merge_runs, task_history
from trendmill.plans.refine import keyed_merge, pending_changes, rebuild, refresh
from trendmill.storage.warehouse import Warehouse
from trendmill.streaming.merge import MergeRule, SilverMerge
from trendmill.streaming.process_log import IDLE_MESSAGE

LATER = START + timedelta(microseconds=1)


@pytest.fixture
def merge(warehouse):
    return SilverMerge(warehouse, VIDEOS)


def run_merge(merge, *rows):
    append_rows(merge.landing, *rows)
    return merge.call()


def assert_view_counts(merge, expected) -> None:
    assert_same_rows(
        merge.silver.read().select("song_id", "song_view_count").collect(), expected
    )


def get_log_statuses(merge) -> list[str]:
    return [row.status for row in merge.log.table.read().orderBy("log_id").collect()]


def test_deduplication_keeps_latest_and_breaks_ties_by_region_then_position(merge):
    run_merge(
        merge,
        landing_row([make_video("newer", 1), make_video("unstamped", 1)], LATER, "US"),
        landing_row(
            [make_video("newer", 0), make_video("tied", 1), make_video("tied", 0)],
            START,
            "GB",
        ),
        landing_row([make_video("tied", 0), make_video("Tied", 1)], START, "US"),
        landing_row(make_payload([make_video("unstamped", 2)], time=None), START, "ZZ"),
    )
    assert_view_counts(
        merge, [("newer", 1), ("unstamped", 2), ("tied", 1), ("Tied", 1)]
    )


def test_late_batch_overwrites_and_null_keys_insert_one_row_per_merge(merge):
    null_key_videos = [make_video(None, 8), make_video(None, 9)]
    run_merge(
        merge,
        landing_row(
            [make_video("a", 5), make_video("kept", 5), *null_key_videos], LATER
        ),
    )
    result = run_merge(
        merge,
        landing_row(
            [make_video("a", None), make_video("new", 5 * 10**9), *null_key_videos],
            START,
        ),
    )
    assert_view_counts(
        merge, [("a", None), ("kept", 5), ("new", 5 * 10**9), (None, 8), (None, 8)]
    )
    assert (result.rows_inserted, result.rows_updated) == (2, 1)
    assert result.message == "SUCCESS: Merged 3 rows from stream."


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "reversed"])
def test_only_if_newer_is_independent_of_batch_order(warehouse, step):
    merge = SilverMerge(warehouse, VIDEOS, MergeRule(only_if_newer=True))
    batches = [
        landing_row(make_payload([make_video("a", 0), make_video(None)], time=None)),
        landing_row([make_video("b", 1), make_video("a", 1)], LATER),
        landing_row([make_video("a", 2), make_video("b", 2)], LATER),
    ]
    for row in batches[::step]:
        run_merge(merge, row).require_success()
    assert_view_counts(merge, [("a", 2), ("b", 1)])
    assert [row.reason for row in merge.quarantine.read().collect()] == ["missing_key"]


def test_categories_are_deduplicated_by_numeric_id_not_title(warehouse):
    merge = SilverMerge(warehouse, CATEGORIES)
    run_merge(
        merge,
        landing_row(
            [make_video(category_id, title="Comedy") for category_id in ("01", "1", 23)]
        ),
    )
    assert sorted(row.category_id for row in merge.silver.read().collect()) == [1, 23]


def test_composite_key_merge_has_separate_table_and_progress(warehouse, merge):
    run_merge(merge, landing_row([make_video("a", 1), make_video(None)], region="US"))
    for region, views in (("GB", 2), ("US", 3)):
        region_merge = keyed_merge(warehouse, VIDEOS, ("song_id", "region"))
        run_merge(region_merge, landing_row([make_video("a", views)], region=region))
    assert_view_counts(region_merge, [("a", 2), ("a", 3)])
    assert_view_counts(merge, [("a", 1), (None, 1)])
    assert merge.pending().count() == 2


def test_duplicate_bad_records_are_all_quarantined_and_counted(merge, as_on_a_cluster):
    rows = [
        landing_row("{cut"),
        landing_row([make_video("a", "1.2K"), make_video("a", 7)]),
        landing_row([]),
    ]
    run_merge(merge, *rows * 20)
    assert_view_counts(merge, [("a", 7)])
    assert_same_rows(
        merge.quarantine.read().groupBy("reason", "bad_value").count().collect(),
        [("unreadable_payload", None, 20), ("bad_value", "1.2K", 20)],
    )
    run = merge.history.read().first()
    assert (run.input_rows, run.set_aside, run.rows_inserted) == (60, 40, 1)


def test_empty_payload_is_consumed_and_idle_calls_are_logged(merge):
    assert merge.call().message == IDLE_MESSAGE
    assert run_merge(merge).message == IDLE_MESSAGE
    assert (
        run_merge(merge, landing_row([])).message
        == "SUCCESS: Merged 0 rows from stream."
    )
    assert merge.call().message == IDLE_MESSAGE
    assert get_log_statuses(merge) == ["SUCCESS"] * 4
    assert_view_counts(merge, [])


def test_strict_failure_leaves_silver_unchanged_and_does_not_block_other_feed(
    warehouse, merge
):
    append_rows(
        merge.landing, landing_row([make_video("a", 2), make_video("b", "x")], LATER)
    )
    append_rows(warehouse.landing(CATEGORIES), landing_row([make_video("3")]))
    report = refresh(warehouse, MergeRule(strict=True))
    assert [call.status for call in report.calls] == ["FAILED", "SUCCESS"]
    assert report.calls[0].message.startswith("FAILED: ")
    assert "song_view_count" in report.summary()["procedures"]["merge_videos"]
    assert merge.has_data() and merge.silver.read().isEmpty()

    # Rows from the failed merge and rows appended since form one batch, so the latest item is kept.
    run_merge(merge, landing_row([make_video("a", 1)], START))
    assert_view_counts(merge, [("a", 2)])


def test_inspecting_pending_rows_does_not_consume_them(merge):
    assert not backlog(merge).first().has_data
    append_rows(
        merge.landing,
        *(landing_row([make_video(f"v{n}")], region=f"R{n:02}") for n in range(12)),
    )
    assert [row.region for row in preview(merge, 2).collect()] == ["R00", "R01"]
    assert backlog(merge).first().pending_rows == pending_changes(merge).count() == 12
    assert merge.call().rows_inserted == 12 and not merge.has_data()


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("rejected_videos", 1),
        ("silver_videos", 1),
        ("process_log", 2),
        ("merge_history", 1),
    ],
)
def test_restart_applies_each_row_exactly_once(warehouse, merge, table, write):
    append_rows(merge.landing, landing_row([make_video(None, 1), make_video("a", "x")]))
    with killed_before(table, write):
        merge.call()
    restarted_merge = SilverMerge(warehouse.reopened(), VIDEOS)
    assert restarted_merge.call().rows_inserted == 1
    assert_view_counts(restarted_merge, [(None, 1)])
    assert (
        restarted_merge.quarantine.read().count()
        == restarted_merge.history.read().count()
        == 1
    )
    assert get_log_statuses(restarted_merge).count("SUCCESS") == 1


def test_merge_is_noop_when_concurrent_merge_commits_first(warehouse, merge):
    append_rows(merge.landing, landing_row([make_video(None, 1), make_video("a", "x")]))
    concurrent_merge = SilverMerge(warehouse.reopened(), VIDEOS)
    with patch.object(
        merge.silver, "count_known", lambda _: concurrent_merge.call().rows_updated
    ):
        assert merge.call().message == IDLE_MESSAGE
    assert_view_counts(merge, [(None, 1)])
    assert merge.quarantine.read().count() == merge.history.read().count() == 1
    log_df = merge.log.table.read().select("log_id", "status", "rows_inserted")
    assert_same_rows(log_df.collect(), [(1, "SUCCESS", 0), (2, "SUCCESS", 1)])


def test_batches_queued_during_downtime_are_merged_individually(spark):
    days = [START + timedelta(days=day) for day in (5, 4, 3, 2)]
    histories = []
    for has_downtime in (False, True):
        merge = SilverMerge(Warehouse.sandbox(spark), VIDEOS)
        for views, day in enumerate(days):
            append_rows(
                merge.landing,
                landing_row([make_video("a", views), make_video(None, views)], day),
            )
            if not has_downtime or day in (days[0], days[-1]):
                SilverMerge(merge.warehouse.reopened(), VIDEOS).catch_up()
        assert_view_counts(merge, [("a", 3), *((None, views) for views in range(4))])
        histories.append(
            merge_runs(merge.history.read(), merge.name).drop("started_at").collect()
        )
    assert histories[0] == histories[1]
    assert [run.silver_rows for run in histories[1]] == [5, 4, 3, 2]


def test_streaming_and_batch_merges_share_progress(merge):
    for views, merge_fn in enumerate([merge.call, merge.catch_up] * 2):
        append_rows(
            merge.landing,
            landing_row([make_video(None, views), make_video("a", views)]),
        )
        merge_fn()
    merge.catch_up()
    assert_view_counts(merge, [("a", 3), *((None, views) for views in range(4))])
    assert (
        get_log_statuses(merge) == ["SUCCESS"] * 4 and merge.history.read().count() == 4
    )


def test_failed_batch_terminates_stream_and_is_retried_on_restart(warehouse, merge):
    append_rows(merge.landing, landing_row([make_video("a"), make_video("b", "x")]))
    with pytest.raises(StreamingQueryException, match="BadRecordsError"):
        SilverMerge(warehouse, VIDEOS, MergeRule(strict=True)).catch_up()
    merge.catch_up()
    assert_view_counts(merge, [("a", 1)])
    assert get_log_statuses(merge) == ["FAILED", "SUCCESS"]
    warehouse.set_up()
    last, first = task_history(warehouse.spark, warehouse.root.path).collect()
    assert (
        first[2:8] == ("2025-03-01", "FAILED", 1, 0, 0, 0)
        and "bad_value" in first.error_message
    )
    assert last[2:9] == ("2025-03-01", "SUCCESS", 1, 1, 0, 1, None)


def test_rows_skipped_by_file_stream_are_still_merged(merge):
    append_rows(merge.landing, landing_row([make_video("a")]))
    merge.catch_up()
    append_rows(merge.landing, landing_row([make_video("b")]))
    # The file stream source ignores files much older than those it has already seen.
    for file in merge.pending().inputFiles():
        os.utime(urlparse(file).path, (0, 1))
    append_rows(merge.landing, landing_row([make_video("c")]))
    merge.catch_up()
    assert_view_counts(merge, [("a", 1), ("b", 1), ("c", 1)])


def test_rebuild_replaces_silver_and_merges_resume(warehouse, merge):
    run_merge(merge, landing_row([make_video("gone")]))
    append_rows(
        warehouse.bronze(VIDEOS),
        make_bronze_row([make_video("a", 2)], LATER),
        make_bronze_row([make_video("a")]),
    )
    assert rebuild(warehouse, VIDEOS) == 1
    assert run_merge(merge, landing_row([make_video("gone", 3)])).rows_inserted == 1
    assert_view_counts(merge, [("a", 2), ("gone", 3)])
