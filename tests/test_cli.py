"""End-to-end tests that run CLI commands in the order an operator would."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import START, landing_row, make_payload, make_video, write_tables
from trendmill.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*arguments: str, status: int = 0) -> str:
        assert main([str(tmp_path / "warehouse"), *arguments], spark) == status
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_recorded_responses_to_reports(spark, run, tmp_path):
    raw_json = json.dumps(
        make_payload([make_video("7", 12, title="Song", channelId="c", categoryId="7")])
    )
    response = {
        "started_at": START,
        "region": "US",
        "status": "success",
        "raw_json": raw_json,
    }
    recorded_path = write_tables(
        tmp_path / "recorded",
        run_settings=[{"started_at": START, "region_list": "US,GB"}],
        api_responses=[{**response, "feed": feed} for feed in ("videos", "categories")],
    )
    ingest_summary = json.loads(run("ingest", "--recorded", recorded_path))
    assert ingest_summary == {"runs": 1, "loaded_regions": 1, "failed_regions": 1}
    assert json.loads(run("sync", "--lag-minutes", "60"))["total_records"] == 0
    flow_summary = json.loads(run("flow", "--recorded", recorded_path))
    assert (flow_summary["ingest"]["runs"], flow_summary["sync"]["total_records"]) == (
        0,
        2,
    )
    assert json.loads(run("backfill"))["bronze_videos"] == {"missing": 0, "changed": 0}
    compacted_tables = {
        path.split("/")[-2] for path in json.loads(run("maintain"))["superseded"]
    }
    assert compacted_tables == {
        "silver_videos",
        "silver_categories",
        "process_log",
        "merge_history",
    }
    assert json.loads(run("rebuild", "videos")) == {"silver_rows": 1}
    run("views")

    query = "SELECT link, total_views FROM videos_with_categories NATURAL JOIN channel_totals"
    assert "|matched|12|" in run("sql", query).replace(" ", "")
    assert "Song" not in run(
        "report", "top_videos_daily", "--where", "day > '2025-03-01'"
    )
    assert "Video title" in run("sql", "DESCRIBE silver_videos")
    assert "2031-02-03" in run(
        "report", "last_watermarks", "--set", "next_mark", "2031-02-03"
    )
    run(
        "report",
        "top_videos_daily",
        "--set",
        "count",
        "1",
        "--output",
        str(tmp_path / "top"),
    )
    assert spark.read.parquet(str(tmp_path / "top")).first().title == "Song"


def test_migrates_tables_with_legacy_payloads(spark, run, tmp_path, database_url):
    legacy_path = write_tables(
        tmp_path / "old",
        landing_videos=[landing_row(repr(make_payload([make_video("a")])))],
    )
    assert "landing_videos" in json.loads(run("setup", "--base", legacy_path))["tables"]
    assert "unreadable_payload" in run("refine", "--strict", status=1)
    spark.streams.resetTerminated()
    with pytest.raises(StreamingQueryException, match="unreadable_payload"):
        run("stream", "--strict")
    assert not spark.streams.active

    assert "|videos|true|1|" in run("pending", "videos").replace(" ", "")
    assert json.loads(run("repair", "videos")) == {"repaired": 1}
    assert "Merged 1 rows" in run("refine", "--repair")
    assert json.loads(run("requeue", "videos")) == {"requeued": 0}
    run("sql", "SELECT * FROM silver_videos", "--append-to", database_url, "videos")
    assert spark.read.jdbc(database_url, "videos").first().song_id == "a"
    assert json.loads(run("sync", "--tables", "absent", status=1))["failed_tables"] == 1


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["ingest"], "Set TRENDMILL_API_KEY"),
        (["setup", "--base", "/no/such/folder"], "holds no tables"),
        (["report", "top_videos_daily", "--set", "size", "1"], "no parameter size"),
        (["sync", "--feed", "charts", "songs"], "no feed songs"),
        (["sql", "SELECT * FROM nowhere"], "nowhere"),
    ],
)
def test_usage_error_logs_descriptive_message(
    run, caplog, monkeypatch, arguments, message
):
    monkeypatch.delenv("TRENDMILL_API_KEY", raising=False)
    run(*arguments, status=2)
    assert message in caplog.text
