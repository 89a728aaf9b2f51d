"""What the upkeep jobs leave on disk."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows
from tests.made_up import START, make_bronze_row, append_rows, landing_row, make_video
from trendmill.analytics.catalog import VIDEO_CATALOG
from trendmill.feeds import CATEGORIES, VIDEOS
from trendmill.plans.inventory import existing_tables
from trendmill.plans.refine import refresh
from trendmill.plans.upkeep import compact, run_maintenance
from trendmill.streaming.merge import SilverMerge


def test_compacted_bronze_has_whole_payloads_in_a_folder_per_day(warehouse):
    first = make_bronze_row([make_video("a", description="long " * 5000)])
    reloaded = {**first, "created_at": START + timedelta(days=1)}
    later = make_bronze_row([], START + timedelta(days=2))
    append_rows(warehouse.bronze(VIDEOS), reloaded, first, later)
    for _ in range(2):
        rows = compact(warehouse, VIDEOS).read()
    kept = rows.select("raw_json", "copies").collect()
    assert_same_rows(kept, [(first["raw_json"], 2), (later["raw_json"], 1)])
    folders = {file.split("/")[-2] for file in rows.inputFiles()}
    assert folders == {"created_day=2025-03-01", "created_day=2025-03-03"}
    assert warehouse.bronze(VIDEOS).read().count() == 3


def test_upkeep_changes_no_rows_and_lists_only_folders_that_no_read_needs(warehouse):
    warehouse.ensure()
    for song_id in ("a", "b"):
        append_rows(warehouse.bronze(VIDEOS), make_bronze_row([make_video(song_id)]))
        append_rows(
            warehouse.landing(VIDEOS),
            landing_row([make_video(song_id, categoryId="03")]),
        )
        append_rows(
            warehouse.landing(CATEGORIES), landing_row([make_video("3", title=song_id)])
        )
        refresh(warehouse)
        before = warehouse.silver(VIDEOS).read().collect()
        superseded = tuple(
            f"{path.removeprefix('file:')}/" for path in run_maintenance(warehouse)
        )
        assert_same_rows(warehouse.silver(VIDEOS).read().collect(), before)

    catalog = warehouse.table(VIDEO_CATALOG).read().select("song_id", "category_title")
    assert_same_rows(catalog.collect(), [("a", "b"), ("b", "b")])
    in_use = [
        file
        for table in existing_tables(warehouse)
        for file in table.read().inputFiles()
    ]
    assert superseded and not any(
        path in file for path in superseded for file in in_use
    )


@pytest.mark.parametrize("slower", ["upkeep", "merge"])
def test_upkeep_and_a_merge_both_finish_when_they_overlap(warehouse, slower):
    merge = SilverMerge(warehouse.reopened(), VIDEOS)
    append_rows(merge.landing, landing_row([make_video("a", 1), make_video(None, 1)]))
    merge.call()
    append_rows(
        merge.landing,
        landing_row([make_video("a", 2), make_video("b", 2), make_video(None, 2)]),
    )

    def after(step, meanwhile):
        waiting = [meanwhile]

        def slow_step(*arguments):
            result = step(*arguments)
            while waiting:
                waiting.pop()()
            return result

        return patch.object(step.__self__, step.__name__, slow_step)

    if slower == "upkeep":
        with after(warehouse.silver(VIDEOS)._rows, merge.catch_up):
            run_maintenance(warehouse)
    else:
        with after(merge.silver.count_known, lambda: run_maintenance(warehouse)):
            merge.catch_up()
    silver = merge.silver.read().select("song_id", "song_view_count")
    assert_same_rows(silver.collect(), [("a", 2), ("b", 2), (None, 1), (None, 2)])
    assert len(merge.silver.superseded()) == 1 and not merge.has_data()
    assert {call.status for call in merge.log.table.read().collect()} == {"SUCCESS"}
    assert warehouse.table(VIDEO_CATALOG).read().count() == (
        4 if slower == "upkeep" else 2
    )
