"""The typed chart history, and reports that read it in place of the payloads."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader

from tests.compare import assert_matches_sql_result, assert_same_rows
from tests.made_up import START, make_bronze_row, make_video, write_tables
from trendmill.analytics import charts, history, tags
from trendmill.feeds import VIDEOS
from trendmill.operators import salted
from trendmill.plans.upkeep import update_chart_history, video_snapshots
from trendmill.sources.tables import read_table
from trendmill.statements import load_statement
from trendmill.storage import commits


@pytest.fixture
def deliveries(spark, warehouse, awkward_tables):
    """Two deliveries to bronze that split the responses of single runs between them."""
    warehouse.ensure()
    bronze = read_table(spark, awkward_tables, "bronze_videos")
    return warehouse.bronze(VIDEOS).append_in_turn(
        bronze, "hash(raw_json, created_at) > 0"
    )


def test_updates_add_up_to_the_whole_history(warehouse, deliveries, awkward_tables):
    for _ in deliveries:
        table = update_chart_history(warehouse)
    assert_matches_sql_result(
        table.read(), load_statement("video_snapshots"), awkward_tables
    )
    assert update_chart_history(warehouse).head().number == 2


def test_each_write_of_the_history_shuffles_its_entries_once(
    warehouse, deliveries, awkward_tables, capsys, monkeypatch
):
    monkeypatch.setattr(salted, "FEWEST_WRITER_ROWS", 1, raising=False)
    for _ in deliveries:
        with patch.object(
            commits, "write_parquet", side_effect=commits.write_parquet
        ) as writes:
            table = update_chart_history(warehouse)
        assert writes.called
        for write in writes.call_args_list:
            write.args[0].explain()
            after_parse = capsys.readouterr().out.split("parseJson")[0]
            assert after_parse.count("Exchange") == 1
            assert "Sort [song_id" in after_parse.split("Exchange")[1]
    assert_matches_sql_result(
        table.read(), load_statement("video_snapshots"), awkward_tables
    )


@pytest.mark.parametrize("count", [None, -1, 0, 4, 2**31 - 1])
def test_odd_and_repeated_responses_settle_whatever_count_they_claim(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(salted, "FEWEST_WRITER_ROWS", 1, raising=False)
    later = START + timedelta(days=1)
    chart = make_bronze_row(
        [make_video("a", 1), make_video(None), make_video("b", 2), make_video("a", 3)]
    )
    nameless = {**chart, "region": None, "ingestion_timestamp": None}
    rows = [chart, nameless] * 3 + [
        make_bronze_row([make_video("b", 4)]),
        make_bronze_row([make_video("a", 5)], later),
    ]
    # The cut payload is made up for the test.
    rows += [make_bronze_row([]), make_bronze_row("{cut"), {**chart, "raw_json": None}]
    tables = write_tables(
        tmp_path, bronze_videos=({**row, "video_count": count} for row in rows)
    )
    found = video_snapshots(spark, tables)
    assert_same_rows(
        found.select(
            "region", "seen_at", "song_id", "position", "song_view_count"
        ).collect(),
        [("US", START, "a", 1, 1), ("US", START, "b", 1, 4), ("US", later, "a", 1, 5)]
        + [(None, None, "a", 1, 1), (None, None, "b", 3, 2)],
    )


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_the_tasks_of_a_busy_day_and_video_do_not_grow_with_them(
    spark, monkeypatch, size
):
    monkeypatch.setattr(salted, "MOST_WRITER_ROWS", 1000)
    rows = spark.range(size).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 7) AS day", "IF(id % 5 = 0, 0, id) AS video"
    )
    gathered = salted.rebalance_for_write(rows, "day", "video", keys=["video", "id"])
    placed = gathered.selectExpr("day", "spark_partition_id() AS task")
    per_task = [row["count"] for row in placed.groupBy("task").count().collect()]
    assert sum(per_task) == size and max(per_task) < 3000
    assert placed.distinct().count() < len(per_task) + 7


def test_reports_are_the_same_however_current_the_history_is(
    spark, warehouse, deliveries, awkward_tables
):
    def scanned_bronze() -> set[str]:
        reader = DataFrameReader.parquet
        with patch.object(
            DataFrameReader, "parquet", autospec=True, side_effect=reader
        ) as reads:
            for report in (
                charts.view_velocity,
                history.video_metadata_history,
                tags.rising_tags,
            ):
                result = report(spark, warehouse.root.path)
                assert_matches_sql_result(
                    result, load_statement(report.__name__), awkward_tables
                )
        paths = (path for call in reads.call_args_list for path in call.args[1:])
        return {path.split("/")[-1] for path in paths if "/bronze_videos" in path}

    next(deliveries)
    update_chart_history(warehouse)
    next(deliveries)
    assert scanned_bronze() == {"commit=2"}
    update_chart_history(warehouse)
    assert scanned_bronze() == set()
