"""Tests for parsing raw payloads into typed items. The malformed payloads are synthetic."""

import json

from tests.compare import assert_same_rows
from tests.made_up import START, create_df, landing_row, make_payload, make_video
from trendmill.feeds import CATEGORIES, VIDEOS
from trendmill.operators.flatten import (
    DOCUMENT,
    serialize_subtrees,
    explode_typed_items,
    with_parsed_document,
)
from trendmill.operators.json_paths import count_paths
from trendmill.operators.screen import (
    IS_ITEM,
    to_silver_rows,
    rejected_rows,
    validate_items,
)
from trendmill.operators.stamp import build_bronze_rows
from trendmill.sources.tables import read_table


def landing(spark, *contents):
    return create_df(spark, "landing_videos", map(landing_row, contents))


def test_parses_only_single_json_objects_without_duplicate_keys(spark):
    valid = ["{}", ' {"a": {"a": 1}, "A": 2}\n']
    malformed = [
        "",
        "[]",
        "null",
        "{} {}",
        "{},{}",
        "{}]",
        '{"a": {"b": 1, "b": 1}}',
        '{"a": NaN}',
    ]
    parsed_df = with_parsed_document(landing(spark, *valid, *malformed)).where(
        f"{DOCUMENT} IS NOT NULL"
    )
    assert [row.raw_json for row in parsed_df.select("raw_json").collect()] == valid


def test_explode_preserves_position_for_items_of_any_type(spark):
    df = landing(
        spark,
        [None, 3, make_video("a", "5"), {"id": {"z": 1, "b": 2}, "statistics": "x"}],
    )
    assert_same_rows(
        explode_typed_items(df, VIDEOS, ["song_id", "song_view_count"]).collect(),
        [(1, None, None), (2, None, None), (3, "a", 5), (4, '{"b":2,"z":1}', None)],
    )


def test_payload_without_items_array_yields_no_items(spark):
    df = landing(
        spark,
        [],
        make_payload(None),
        make_payload({"id": "a"}),
        {"Items": [make_video("a")]},
    )
    assert explode_typed_items(df, VIDEOS, ["song_id"]).isEmpty()
    assert validate_items(df, VIDEOS).where(f"{IS_ITEM} OR set_aside").isEmpty()


def test_deferred_casting_matches_eager_casting(spark, awkward_tables):
    for feed in (VIDEOS, CATEGORIES):
        bronze_df = read_table(spark, awkward_tables, f"bronze_{feed.name}")
        deferred_df = to_silver_rows(
            validate_items(bronze_df, feed).where(IS_ITEM), feed
        )
        eager_df = serialize_subtrees(
            explode_typed_items(bronze_df, feed, feed.columns)
        )
        assert_same_rows(deferred_df.collect(), eager_df.collect())


def test_rejected_rows_report_each_error_with_raw_record(spark):
    df = landing(
        spark, "{cut", [make_video("a", 50.0, publishedAt="soon"), {"kind": "é"}]
    )
    rejected_df = rejected_rows(
        validate_items(df, VIDEOS, required=["song_id"]), VIDEOS
    )
    invalid_record = (
        '{"id":"a","snippet":{"publishedAt":"soon"},"statistics":{"viewCount":50}}'
    )
    assert_same_rows(
        rejected_df.select("reason", "position", "bad_value", "raw_record").collect(),
        [
            ("unreadable_payload", None, None, "{cut"),
            ("bad_value", 1, "soon", invalid_record),
            ("bad_value", 1, "50.0", invalid_record),
            ("missing_key", 2, None, '{"kind":"é"}'),
        ],
    )


def test_overwrites_pipeline_metadata_and_preserves_other_keys(spark):
    original_fields = {
        "items": [make_video("é")],
        "extra": {"deep": [None, 10**30]},
        "": None,
    }
    raw_json = json.dumps(
        {**original_fields, "_pipeline_metadata": {"old": 1}}, indent=2
    )
    response = {
        "started_at": START,
        "feed": "videos",
        "region": "GB",
        "status": "success",
    }
    responses_df = create_df(
        spark, "api_responses", [{**response, "raw_json": raw_json}]
    )
    bronze_payload = json.loads(
        build_bronze_rows(responses_df, VIDEOS).first().raw_json
    )
    assert bronze_payload.pop("_pipeline_metadata") == {
        "ingestion_id": "20250301_000000",
        "ingestion_timestamp": "2025-03-01T00:00:00",
        "region": "GB",
        "source": "youtube_data_api_v3",
        "video_count": 1,
    }
    assert bronze_payload == original_fields


def test_counts_json_paths_at_any_depth():
    assert count_paths('{"a": [[1, "2"], {"b": null}], "a.b": true}') == {
        ("$.a", "array"): 1,
        ("$.a[]", "array"): 1,
        ("$.a[]", "object"): 1,
        ("$.a[][]", "number"): 1,
        ("$.a[][]", "string"): 1,
        ("$.a[].b", "null"): 1,
        ("$.a.b", "boolean"): 1,
    }


def test_malformed_payloads_have_no_json_paths():
    for raw_json in (
        "",
        "[1]",
        '{"a": NaN}',
        '{"a": 1} x',
        '{"a": [{"b": 1, "b": 2}]}',
        '{"a": "\n"}',
    ):
        assert not count_paths(raw_json)
