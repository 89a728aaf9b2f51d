"""Streaming views stay correct with late data, duplicate rows and retried micro-batches."""

import re
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.compare import assert_matches_sql_result, assert_same_rows
from tests.made_up import START, make_bronze_row, append_rows, make_video, write_tables
from trendmill.feeds import CATEGORIES, VIDEOS
from trendmill.statements import load_statement
from trendmill.storage.warehouse import Warehouse
from trendmill.streaming import chart_views

VIEW_SQL_NAMES = {
    chart_views.RegionWindows: "stream_region_windows",
    chart_views.VideoLifetimes: "stream_video_lifetimes",
    chart_views.TrendingSessions: "stream_trending_spells",
    chart_views.CategoryJoin: "stream_category_join",
    chart_views.ChannelTotals: "stream_channel_totals",
}


def hours_after_start(hours: float):
    return START + timedelta(hours=hours)


def refresh_and_read(view, *rows, feed=VIDEOS):
    append_rows(view.warehouse.bronze(feed), *rows)
    view.catch_up()
    return view.read()


def test_late_observation_merges_two_sessions(warehouse):
    view = chart_views.TrendingSessions(warehouse)
    columns = ["spell_start", "spell_end", "sightings"]
    initial_df = refresh_and_read(
        view,
        *(
            make_bronze_row([make_video("a")], hours_after_start(hours))
            for hours in (0, 26, 39.001)
        )
    )
    assert initial_df.count() == 3
    merged_df = refresh_and_read(
        view, make_bronze_row([make_video("a")], hours_after_start(13))
    ).select(columns)
    assert_same_rows(
        merged_df.collect(),
        [
            (hours_after_start(0), hours_after_start(26), 3),
            (hours_after_start(39.001), hours_after_start(39.001), 1),
        ],
    )


def test_channel_change_removes_video_from_old_channel_totals(warehouse):
    view = chart_views.ChannelTotals(warehouse)
    refresh_and_read(
        view,
        make_bronze_row(
            [make_video("a", 9, channelId="old"), make_video("b", 4)],
            hours_after_start(1),
        ),
    )
    updated_row = make_bronze_row([make_video("a", 5)], hours_after_start(2))
    stale_row = make_bronze_row(
        [make_video("b", 100, channelId="old")], hours_after_start(0)
    )
    totals_df = refresh_and_read(view, updated_row, stale_row).select(
        "channel_id", "videos", "total_views"
    )
    assert_same_rows(totals_df.collect(), [(None, 2, 9)])


def test_entry_matches_late_arriving_category(warehouse):
    view = chart_views.CategoryJoin(warehouse)
    assert (
        not refresh_and_read(view, make_bronze_row([make_video("a", categoryId="03")]))
        .first()
        .matched
    )
    joined_df = refresh_and_read(
        view, make_bronze_row([make_video("3", title="Music")]), feed=CATEGORIES
    )
    assert_same_rows(
        joined_df.select("matched", "category_title").collect(), [(True, "Music")]
    )


def test_batch_reads_only_affected_day_partitions(warehouse):
    view = chart_views.RegionWindows(warehouse, batch_bytes=1)
    append_rows(
        warehouse.bronze(VIDEOS),
        *(
            make_bronze_row([make_video("a")], hours_after_start(24 * day))
            for day in range(5)
        )
    )
    view.catch_up()
    assert view.result.head().number == 5

    parquet_patch = patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    )
    with parquet_patch as parquet_spy:
        append_rows(
            warehouse.bronze(VIDEOS),
            make_bronze_row([make_video("b")], hours_after_start(48)),
        )
        view.catch_up()
    read_paths = [
        path
        for call in parquet_spy.call_args_list
        for path in call.args[1:]
        if "commit=" in path
    ]
    assert read_paths and all(
        re.search(r"commit=\d+/day=2025-03-03$", path) for path in read_paths
    )
    assert sorted(row.videos for row in view.read().collect()) == [1, 1, 1, 1, 2]


@pytest.mark.parametrize("view_type", chart_views.LIVE_VIEWS)
def test_retried_batch_that_replaces_an_observation_is_idempotent(
    spark, tmp_path, view_type
):
    initial_rows = [
        make_bronze_row(
            [
                make_video("b", 2),
                make_video("a", 900, channelId="wrong", categoryId="5"),
            ]
        )
    ]
    late_rows = [
        *initial_rows,
        make_bronze_row([make_video("a", 7, categoryId="3")]),
        make_bronze_row([make_video("b")], hours_after_start(30)),
    ]
    category_rows = [make_bronze_row([make_video("3", title="Music")])]
    initial_tables = write_tables(
        tmp_path / "early", bronze_videos=initial_rows, bronze_categories=category_rows
    )
    view = view_type(Warehouse.sandbox(spark, initial_tables))
    view.catch_up()

    with patch.object(view.result, "publish", side_effect=OSError("unavailable")):
        with pytest.raises(StreamingQueryException, match="unavailable"):
            refresh_and_read(view, *late_rows)
    restarted_view = view_type(view.warehouse.reopened())
    restarted_view.catch_up()

    full_tables = write_tables(
        tmp_path / "all",
        bronze_videos=initial_rows + late_rows,
        bronze_categories=category_rows,
    )
    assert_matches_sql_result(
        restarted_view.read(), load_statement(VIEW_SQL_NAMES[view_type]), full_tables
    )
