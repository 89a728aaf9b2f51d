"""Tests for fetching, loading and auditing. All API keys and responses are fake."""

import io
import json
from datetime import timedelta
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

import pytest

from tests.compare import assert_same_rows
from tests.made_up import START, create_df, make_payload, make_video
from tests.stops import killed_before
from trendmill.feeds import CATEGORIES, VIDEOS
from trendmill.monitoring import fetches
from trendmill.plans.flow import run_flow
from trendmill.plans.ingest import IngestJob, load_bronze, single_run
from trendmill.plans.inventory import existing_tables
from trendmill.runtime import UsageError
from trendmill.sources.api import LiveApi, RecordedApi
from trendmill.sources.http_client import HttpClient
from trendmill.storage import specs
from trendmill.storage.commits import ConcurrentWriteError

FAKE_API_KEY = "MADE-UP/KEY"


def responses(spark, *feed_regions):
    """Return a DataFrame with a successful API response for each (feed, region) pair."""
    response = {
        "status": "success",
        "raw_json": json.dumps(make_payload([make_video("7")], time=None)),
    }
    rows = (
        {"started_at": START, "feed": f, "region": r, **response}
        for f, r in feed_regions
    )
    return create_df(spark, "api_responses", rows)


def make_stub_api(url_log_path) -> LiveApi:
    """Return a stub API that rejects region ZZ and logs each requested URL to ``url_log_path``."""

    def stub_get(url: str, _timeout: float) -> str:
        with open(url_log_path, "a") as file:
            file.write(url + "\n")
        if "regionCode=ZZ" in url:
            raise HTTPError(url, 400, f"no such region in {url}", None, None)
        return '{"items": [{"id": "7"}]}'

    return LiveApi(HttpClient(FAKE_API_KEY, stub_get, backoff_seconds=0))


@pytest.mark.parametrize(
    ("answered", "status", "details"),
    [("videos", "SUCCESS", (1, 0, 0)), ("categories", "PARTIAL_SUCCESS", (0, 1, 1))],
)
def test_audit_status_depends_only_on_video_fetches(
    spark, warehouse, answered, status, details
):
    api = RecordedApi(
        responses(spark, (answered, "US"), (answered, "US"), (answered, "GB"))
    )
    (audit,) = (
        IngestJob(warehouse, api).run(single_run(spark, START, "us, US,,")).collect()
    )
    assert (audit.total_regions, audit.status) == (1, status)
    assert tuple(json.loads(audit.error_details).values()) == details


def test_failed_region_does_not_abort_ingest_or_leak_api_key(
    spark, warehouse, tmp_path
):
    IngestJob(warehouse, make_stub_api(tmp_path / "urls")).run(
        single_run(spark, START, "US,ZZ")
    )

    urls = [
        urlparse(url) for url in (tmp_path / "urls").read_text().split() if "=US" in url
    ]
    query_params = {url.path.split("/")[-1]: parse_qs(url.query) for url in urls}
    assert query_params["videos"]["chart"] == ["mostPopular"] and query_params[
        "videos"
    ]["maxResults"] == ["50"]
    assert query_params["videoCategories"]["key"] == [FAKE_API_KEY]
    for feed in (VIDEOS, CATEGORIES):
        assert [row.region for row in warehouse.bronze(feed).read().collect()] == ["US"]
    stored_text = str([table.read().collect() for table in existing_tables(warehouse)])
    assert "no such region" in stored_text and "MADE-UP" not in stored_text


def test_fetch_reports_show_ingest_counts_and_errors(spark, warehouse):
    def stub_get(url: str, _timeout: float) -> str:
        errors_by_region = {
            "GB": (403, "quotaExceeded", f"{FAKE_API_KEY} is used up"),
            "ZZ": (400, "badRegion", "no"),
        }
        region = parse_qs(urlparse(url).query)["regionCode"][0]
        if region == "US":
            return '{"items": [{"id": "7"}, {"id": "8"}]}'
        if region not in errors_by_region:
            raise HTTPError(url, 502, "Refused", None, io.BytesIO(b"<h1>down \xff"))
        status, reason, message = errors_by_region[region]
        body = json.dumps(
            {"error": {"message": message, "errors": [{"reason": reason}]}}
        )
        raise HTTPError(url, status, "Refused", None, io.BytesIO(body.encode()))

    api = LiveApi(HttpClient(FAKE_API_KEY, stub_get, backoff_seconds=0))
    IngestJob(warehouse, api).run(single_run(spark, START, "US,GB,ZZ,DE"))

    def collect_video_rows(report, *columns: str) -> list:
        report_df = report(spark, warehouse.root.path)
        return report_df.where("feed = 'videos'").select(*columns).collect()

    counts = collect_video_rows(
        fetches.fetch_counts, "regions_successful", "regions_failed", "item_total"
    )
    assert_same_rows(counts, [(1, 3, 2)])
    assert {
        cause for (cause,) in collect_video_rows(fetches.fetch_error_causes, "cause")
    } == {
        "HTTP Error 403: Refused: quotaExceeded: *** is used up",
        "HTTP Error 400: Refused: badRegion: no",
        "HTTP Error 502: Refused: <h1>down \ufffd",
    }
    http_errors = collect_video_rows(
        fetches.api_refusals, "region", "http_status", "reason"
    )
    assert sorted(http_errors) == [
        ("DE", 502, None),
        ("GB", 403, "quotaExceeded"),
        ("ZZ", 400, "badRegion"),
    ]
    with pytest.raises(UsageError, match="no table api_calls"):
        fetches.api_call_health(spark, warehouse.root.path)


@pytest.mark.parametrize(
    "table", ["bronze_videos", "bronze_categories", "ingestion_audit"]
)
def test_restart_does_not_duplicate_fetches_or_loads(spark, warehouse, tmp_path, table):
    api = make_stub_api(tmp_path / "urls")
    run_df = single_run(spark, START, "US,GB")
    with killed_before(table):
        IngestJob(warehouse, api).run(run_df)
    assert warehouse.table(specs.INGESTION_AUDIT).read().isEmpty()

    assert IngestJob(warehouse.reopened(), api).run(run_df).count() == 1
    assert IngestJob(warehouse.reopened(), api).run(run_df).count() == 0
    assert len((tmp_path / "urls").read_text().split()) == 4
    assert [warehouse.bronze(feed).read().count() for feed in (VIDEOS, CATEGORIES)] == [
        2,
        2,
    ]


def test_ingest_loads_nothing_after_concurrent_write(spark, warehouse):
    api = RecordedApi(responses(spark, ("videos", "US")))
    run_df = single_run(spark, START, "US")

    def fetch_after_concurrent_ingest(requests):
        IngestJob(warehouse.reopened(), api).run(run_df)
        return api.fetch(requests)

    with pytest.raises(ConcurrentWriteError):
        IngestJob(warehouse, SimpleNamespace(fetch=fetch_after_concurrent_ingest)).run(
            run_df
        )
    assert warehouse.bronze(VIDEOS).read().count() == 1
    assert warehouse.table(specs.INGESTION_AUDIT).read().count() == 1


def test_audit_ids_increase_across_runs(spark, warehouse):
    job = IngestJob(warehouse, RecordedApi(responses(spark)))
    run_dfs = (
        single_run(spark, START + timedelta(hours=hours), "") for hours in (0, 6)
    )
    first, second = (job.run(run_df).first() for run_df in run_dfs)
    assert first.id < second.id and (second.total_regions, second.status) == (
        0,
        "SUCCESS",
    )


def test_load_bronze_does_not_deduplicate_repeated_loads(spark, warehouse):
    responses_df = responses(spark, ("videos", "US"), ("categories", "US"))
    assert [load_bronze(warehouse, VIDEOS, responses_df) for _ in range(2)] == [1, 1]
    assert warehouse.bronze(VIDEOS).read().count() == 2


@pytest.mark.parametrize("table", ["landing_videos", "sync_watermark", "silver_videos"])
def test_flow_resumes_after_crash(spark, warehouse, table):
    api = RecordedApi(responses(spark, ("videos", "US"), ("categories", "US")))
    run_df = single_run(spark, START, "US")
    with killed_before(table):
        run_flow(warehouse, api, run_df)
    assert not run_flow(warehouse.reopened(), api, run_df).failures
    for feed, key in ((VIDEOS, "7"), (CATEGORIES, 7)):
        assert warehouse.landing(feed).read().count() == 1
        silver_df = warehouse.silver(feed).read().select(feed.key, "ingestion_time")
        assert_same_rows(silver_df.collect(), [(key, START)])


@pytest.mark.parametrize(
    ("statuses", "outcome", "calls"),
    [
        ([503, 429, 200], "success", 3),
        ([503] * 3, "failed", 3),
        ([403, 200], "failed", 1),
    ],
)
def test_retries_only_transient_failures(statuses, outcome, calls):
    remaining_statuses = list(statuses)

    def stub_get(url: str, _timeout: float) -> str:
        if (status := remaining_statuses.pop(0)) != 200:
            raise HTTPError(url, status, "refused", None, None)
        return "{}"

    assert (
        HttpClient(FAKE_API_KEY, stub_get, backoff_seconds=0).answer(
            "https://x.example/v?a=1"
        )[0]
        == outcome
    )
    assert len(statuses) - len(remaining_statuses) == calls


def test_no_request_is_sent_without_api_key(monkeypatch):
    monkeypatch.delenv("TRENDMILL_API_KEY", raising=False)
    assert LiveApi().client.answer("https://x.example")[:3] == (
        "failed",
        None,
        "no API key is set",
    )
    with pytest.raises(UsageError, match="TRENDMILL_API_KEY"):
        LiveApi().require_key()
    assert "MADE-UP" not in repr(LiveApi(HttpClient(FAKE_API_KEY)))
