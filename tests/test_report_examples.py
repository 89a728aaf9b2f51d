"""Tests that run reports on small synthetic tables and compare with hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.made_up import (
    START,
    as_landed,
    make_bronze_row,
    landing_row,
    make_video,
    write_tables,
)
from trendmill.reports import REPORTS
from trendmill.storage import specs


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables) -> list:
        tables_dir = write_tables(
            tmp_path, **(dict.fromkeys(specs.SPECS_BY_NAME, ()) | tables)
        )
        return REPORTS[name](spark, tables_dir).collect()

    return run_report


def hours_after_start(hours: float):
    return START + timedelta(hours=hours)


def march_date(day: int) -> date:
    return date(2025, 3, day)


def make_chart_row(hours: float, song_ids: str, region: str = "US", **columns) -> dict:
    return make_bronze_row(
        [make_video(song_id) for song_id in song_ids],
        hours_after_start(hours),
        region,
        **columns,
    )


def make_sync_log_rows(*attempts: tuple, table: str = "t") -> list[dict]:
    """Build sync log rows from (previous watermark, current watermark, status) tuples.

    Watermarks are given in hours after START, and row IDs start at 1.
    """
    return [
        {
            "id": row_id,
            "table_name": table,
            "last_sync_time": (
                None if previous_hours is None else hours_after_start(previous_hours)
            ),
            "current_sync_time": hours_after_start(current_hours),
            "status": status,
            "error_message": f"error {row_id}",
        }
        for row_id, (previous_hours, current_hours, status) in enumerate(
            attempts, start=1
        )
    ]


def test_chart_movement(report):
    charts = [
        make_chart_row(0, "abcd"),
        make_chart_row(48, "bace"),
        make_chart_row(54, "bxcy"),
        make_chart_row(48, "a", "GB"),
    ]
    movements = [
        ("a", 2, 1, "down"),
        ("b", 1, 2, "up"),
        ("c", 3, 3, "same"),
        ("d", None, 4, "left"),
        ("e", 4, None, "entered"),
        ("x", 2, None, "entered"),
        ("y", 4, None, "entered"),
    ]
    expected = [
        ("US", march_date(3), song_id, march_date(1), *movement)
        for song_id, *movement in movements
    ]
    assert_same_rows(report("chart_movement", bronze_videos=charts), expected)


def test_rising_tags(report):
    initial_videos = [make_video("a", tags=["pop", "jazz"])]
    later_videos = [
        *initial_videos,
        make_video("b", tags=["POP ", "rock", "Rock"]),
        make_video("c", tags=["folk", "rock"]),
    ]
    charts = [
        make_bronze_row(initial_videos),
        *(
            make_bronze_row(later_videos, hours_after_start(hours))
            for hours in (24, 30, 72)
        ),
    ]
    gains = [(1, "rock", 2, 0, 2), (2, "folk", 1, 0, 1), (3, "pop", 2, 1, 1)]
    expected = [("US", march_date(2), *gain) for gain in gains]
    assert_same_rows(report("rising_tags", bronze_videos=charts), expected)


def test_region_spread(report):
    charts = [
        make_chart_row(0, "abc"),
        make_chart_row(30, "ad"),
        make_chart_row(0, "z", "DE"),
    ]
    charts += [
        make_chart_row(0, "c", "GB"),
        make_chart_row(1.5, "a", "GB"),
        make_chart_row(6, "bd", "GB"),
    ]
    expected = [("US", "GB", 4, 2, 1, 3.75), ("GB", "US", 4, 1, 1, 24.0)]
    assert_same_rows(report("region_spread", bronze_videos=charts), expected)


def test_sync_outages(report):
    statuses = ["FAILED", None, "SUCCESS", "SUCCESS", "success"]
    attempts = make_sync_log_rows(
        *((None, hours, status) for hours, status in enumerate(statuses))
    )
    assert_same_rows(
        report("sync_outages", sync_watermark=attempts),
        [
            (
                1,
                "t",
                hours_after_start(0),
                hours_after_start(1),
                2,
                "error 2",
                hours_after_start(2),
            ),
            (5, "t", hours_after_start(4), hours_after_start(4), 1, "error 5", None),
        ],
    )


def test_watermark_chain_check(report):
    watermarks = [(None, 1), (1, 2), (1, 2), (3, 4), (3, 5), (None, 6), (6, 8)]
    attempts = make_sync_log_rows(
        *((*pair, "SUCCESS") for pair in watermarks), (6, 7, "FAILED")
    )
    assert_same_rows(
        report("watermark_chain_check", sync_watermark=attempts),
        [
            (
                3,
                "t",
                hours_after_start(1),
                hours_after_start(2),
                hours_after_start(1),
                "repeat",
            ),
            (
                4,
                "t",
                hours_after_start(3),
                hours_after_start(4),
                hours_after_start(2),
                "gap",
            ),
            (
                5,
                "t",
                hours_after_start(3),
                hours_after_start(5),
                hours_after_start(4),
                "overlap",
            ),
            (6, "t", None, hours_after_start(6), hours_after_start(5), "reload"),
        ],
    )


def test_reconcile_bronze_landing(report):
    matched, missing, duplicated, altered = (
        make_chart_row(0, "a", region) for region in ("US", "GB", "DE", "FR")
    )
    landed_rows = [
        matched,
        duplicated,
        duplicated,
        {**altered, "raw_json": "{}"},
        make_chart_row(-99, "archived"),
    ]
    actual = report(
        "reconcile_bronze_landing",
        bronze_videos=[
            matched,
            missing,
            duplicated,
            altered,
            make_chart_row(9, "not due"),
        ],
        landing_videos=map(as_landed, landed_rows),
        sync_watermark=make_sync_log_rows((None, 1, "SUCCESS"), table="bronze_videos"),
    )
    mismatches = [
        ("GB", 1, 0, 0, "missing"),
        ("DE", 1, 2, 0, "surplus"),
        ("FR", 1, 1, 1, "altered"),
    ]
    assert_same_rows(
        actual, [("videos", "20250301_000000", *mismatch) for mismatch in mismatches]
    )


def test_reconcile_bronze_silver(report):
    ingestion_times = {
        "a": hours_after_start(6),
        "b": hours_after_start(0),
        "c": None,
        "z": hours_after_start(0),
    }
    silver_rows = [
        {"song_id": song_id, "ingestion_time": time}
        for song_id, time in ingestion_times.items()
    ]
    charts = [make_chart_row(0, "abd"), make_chart_row(6, "abc")]
    assert_same_rows(
        report(
            "reconcile_bronze_silver", bronze_videos=charts, silver_videos=silver_rows
        ),
        [
            ("b", hours_after_start(6), hours_after_start(0), "stale"),
            ("c", hours_after_start(6), None, "stale"),
            ("d", hours_after_start(0), None, "missing"),
        ],
    )


def test_reconcile_audit_bronze(report):
    def make_audit_row(row_id: int, hours: int, videos_loaded: int) -> dict:
        details = json.dumps({"trending_loaded": videos_loaded, "categories_loaded": 0})
        return {
            "id": row_id,
            "started_at": hours_after_start(hours),
            "error_details": details,
        }

    assert_same_rows(
        report(
            "reconcile_audit_bronze",
            ingestion_audit=[
                make_audit_row(1, 0, 9),
                make_audit_row(2, 0, 1),
                make_audit_row(3, 6, 2),
                make_audit_row(4, 12, 1),
            ],
            bronze_videos=[
                make_chart_row(0, "a"),
                make_chart_row(6, "a"),
                make_chart_row(18, "a"),
            ],
        ),
        [
            (hours_after_start(0), 2, 1, 0, 1, 0, "match"),
            (hours_after_start(6), 1, 1, 0, 2, 0, "mismatch"),
            (hours_after_start(12), 1, 0, 0, 1, 0, "not_in_bronze"),
            (hours_after_start(18), 0, 1, 0, None, None, "unaudited"),
        ],
    )


def test_fetch_error_causes(report):
    def make_response(hours: int, region: str, error: str | None) -> dict:
        request = {
            "started_at": hours_after_start(hours),
            "feed": "videos",
            "region": region,
        }
        return {**request, "status": "failed" if error else "success", "error": error}

    quota_errors = [
        make_response(hours, "US", f"quota at https://x.example/{hours}")
        for hours in (0, 0, 6)
    ]
    responses = [
        *quota_errors,
        make_response(6, "ZZ", "bad region\n  at line 3"),
        make_response(6, "GB", None),
    ]
    assert_same_rows(
        report("fetch_error_causes", api_responses=responses),
        [
            (
                "videos",
                "quota at <url>",
                2,
                2,
                1,
                hours_after_start(0),
                hours_after_start(6),
            ),
            (
                "videos",
                "bad region",
                1,
                1,
                1,
                hours_after_start(6),
                hours_after_start(6),
            ),
        ],
    )


def test_api_call_health(report):
    outcomes = [
        (200, 10.0, True),
        (429, 20.0, False),
        (500, 40.0, None),
        (None, float("nan"), None),
    ]
    calls = [
        {
            "feed": "videos",
            "created_at": START,
            "http_status": http_status,
            "latency_ms": latency_ms,
            "cached": cache_hit,
        }
        for http_status, latency_ms, cache_hit in outcomes
    ]
    expected = [("videos", march_date(1), 4, 1, 2, 1, 1, 20.0, 38.0)]
    assert_same_rows(report("api_call_health", api_calls=calls), expected)


def test_layer_freshness(report):
    actual = report(
        "layer_freshness",
        bronze_videos=[make_chart_row(0, "a"), make_chart_row(12, "a")],
        landing_videos=[landing_row([], hours_after_start(4.5))],
        silver_videos=[{"song_id": "a"}],
    )
    layers = [
        ("bronze", 2, hours_after_start(12), 0.0),
        ("landing", 1, hours_after_start(4.5), 7.5),
        ("silver", 1, None, None),
    ]
    assert_same_rows(actual, [("videos", *layer) for layer in layers])


def test_bronze_load_delays(report):
    loads = [
        make_chart_row(0, "a", created_at=time)
        for time in (
            hours_after_start(0),
            hours_after_start(1),
            hours_after_start(11),
            None,
        )
    ]
    expected = [("videos", march_date(1), 4, 1, 1, 3600.0, 38880.0, 39600.0)]
    assert_same_rows(report("bronze_load_delays", bronze_videos=loads), expected)
