"""Regression tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from tests.made_up import START, make_bronze_row, append_rows
from trendmill.feeds import VIDEOS
from trendmill.monitoring import freshness, ledger, quality, reconcile
from trendmill.operators import ordered
from trendmill.operators.merge import deduplicate_valid_items
from trendmill.operators.ranking import SortKey
from trendmill.operators.screen import to_silver_rows, validate_items
from trendmill.operators.sightings import explode_entries, deduplicate_entries
from trendmill.plans.ingest import plan_requests, single_run
from trendmill.plans.upkeep import deduplicate_responses
from trendmill.reports import REPORTS, WAREHOUSE_ONLY_REPORTS
from trendmill.runtime import materialize
from trendmill.sources.api import RecordedApi
from trendmill.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def bronze(spark, awkward_tables):
    return read_table(spark, awkward_tables, "bronze_videos")


def test_merge_parses_once_and_partially_deduplicates_before_single_shuffle(
    plan, bronze
):
    plan_text = plan(
        to_silver_rows(
            deduplicate_valid_items(validate_items(bronze, VIDEOS), ["song_id"]), VIDEOS
        )
    )
    assert plan_text.count("parseJson") == 1 and "Python" not in plan_text
    _, before_shuffle = plan_text.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "description" not in before_shuffle


def test_item_filters_do_not_reparse_json(plan, bronze):
    entries_df = deduplicate_entries(explode_entries(bronze, "song_view_count")).where(
        "song_view_count > 0"
    )
    assert plan(entries_df).count("parseJson") == 1


def test_daily_report_pushes_day_filter_below_json_parsing(spark, plan, awkward_tables):
    plan_text = plan(
        REPORTS["top_videos_daily"](spark, awkward_tables).where("day = '2025-03-02'")
    )
    assert "2025-03-02" in plan_text.split("parseJson")[1]


def test_recorded_responses_are_filtered_to_requested_runs_before_shuffle(
    spark, plan, awkward_tables
):
    api = RecordedApi(read_table(spark, awkward_tables, "api_responses"))
    plan_text = plan(api.fetch(plan_requests(single_run(spark, START, "GB"))))
    _, before_shuffle = plan_text.split("partial_first(raw_json")
    assert re.search(r"Filter .*started_at#\d+ >= .*started_at#\d+ <= ", before_shuffle)


@pytest.mark.parametrize(
    "report",
    [
        freshness.region_coverage_gaps,
        freshness.layer_freshness,
        reconcile.reconcile_audit_bronze,
    ],
)
def test_load_reports_prune_payload_column(spark, plan, awkward_tables, report):
    assert "raw_json" not in plan(report(spark, awkward_tables), "formatted")


def test_window_columns_require_two_full_shuffles(spark, plan, monkeypatch):
    plans = []

    def explain_and_materialize(df, label):
        plans.append(plan(df))
        return materialize(df, label)

    monkeypatch.setattr(ordered, "materialize", explain_and_materialize)
    input_df = spark.range(100).selectExpr("id", "id % 3 AS k")
    windowed_df = ordered.with_window_columns(
        input_df, ["k"], [SortKey("id")], previous={"a": "id"}, running={"b": "1"}
    )
    main_plan, _ = plan(windowed_df).split("BroadcastExchange")
    assert plans[0].count("Exchange") == 2 and "Exchange" not in main_plan


def test_deduplicates_responses_without_shuffling_payloads(plan, warehouse):
    bronze = warehouse.bronze(VIDEOS)
    append_rows(bronze, make_bronze_row([]), make_bronze_row([]))
    deduplicated_df = deduplicate_responses(
        bronze.located(bronze.head()), ["region", "raw_json"]
    )
    assert (
        not re.search(r"\bExchange|Sort", plan(deduplicated_df))
        and deduplicated_df.first().copies == 2
    )


def test_schema_profile_parses_each_payload_once(spark, plan, awkward_tables):
    plan_text = plan(quality.payload_schema_profile(spark, awkward_tables))
    assert plan_text.count("MapInArrow") == 1 and "parseJson" not in plan_text


def test_recent_watermarks_avoids_global_sort(spark, plan, awkward_tables):
    plan_text = plan(ledger.recent_watermarks(spark, awkward_tables))
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if REPORTS[name] not in WAREHOUSE_ONLY_REPORTS]
)
def test_reports_avoid_cross_joins_and_single_partition_sorts(
    spark, plan, awkward_tables, name
):
    plan_text = plan(REPORTS[name](spark, awkward_tables))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_text
    )
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan_text)
