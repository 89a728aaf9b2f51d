"""Tests for the scalar functions, focused on edge cases that break naive implementations."""

import json
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trendmill.functions import casts, text, times
from trendmill.functions.documents import (
    item_count,
    get_json_field,
    parse_with_end_marker,
)
from trendmill.functions.literals import literal_to_json

# This time does not exist in the session time zone because it falls in a DST gap.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 59, 999_990)
JSON_OBJECTS = st.dictionaries(
    st.text(),
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=8,
    ),
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that a function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame(
            pa.table({"value": list(cases)}), f"value {data_type}"
        )
        results = [row[0] for row in df.selectExpr(function("value")).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_integer_accepts_only_digits_within_64_bits(check):
    invalid = [
        "",
        " 5",
        "5\n",
        "+5",
        "5.0",
        "1e3",
        "1.2K",
        "٥",
        "9223372036854775808",
        None,
    ]
    valid = {
        "03": 3,
        "-0": 0,
        "5000000000": 5 * 10**9,
        "-9223372036854775808": -(2**63),
    }
    check(casts.integer, valid | dict.fromkeys(invalid))


def test_json_integer_accepts_quoted_and_unquoted_values(check):
    cases = {"7": 7, '"07"': 7} | dict.fromkeys(["50.0", "5e1", "true", "[1]", "null"])
    check(lambda value: casts.json_integer(f"parse_json({value})"), cases)


def test_boolean_accepts_only_lowercase_true_and_false(check):
    check(
        casts.boolean,
        {"true": True, "false": False, "TRUE": None, "yes": None, "1": None},
    )


def test_utc_time_converts_to_utc_and_rejects_invalid_timestamps(check):
    valid = {
        "2025-03-09T02:30:59.99999Z": DST_GAP_TIME,
        "2025-03-01 00:00:00": datetime(2025, 3, 1),
        "2025-03-01T02:00:00+05:30": datetime(2025, 2, 28, 20, 30),
        "2025-03-01T02:00:00-00:30": datetime(2025, 3, 1, 2, 30),
    }
    invalid = [
        "2025-02-29T00:00:00",
        "2025-03-01",
        "2025-03-01T24:00:00",
        "2025-03-01T23:59:60",
        "2025-03-01T00:00:00.1234567",
        "2025-03-01T00:00:00+25:00",
        "2025-03-01T00:00:00Z\n",
    ]
    check(casts.utc_time, valid | dict.fromkeys(invalid))


def test_timestamp_formatting_and_bucketing_ignore_session_time_zone(check):
    midnight = datetime(2025, 3, 9)
    iso_cases = {
        DST_GAP_TIME: "2025-03-09T02:30:59.999990",
        midnight: "2025-03-09T00:00:00",
        None: None,
    }
    check(times.iso_text, iso_cases, "timestamp_ntz")
    check(times.second_text, {DST_GAP_TIME: "2025-03-09 02:30:59"}, "timestamp_ntz")
    check(times.run_id, {DST_GAP_TIME: "20250309_023059"}, "timestamp_ntz")
    bucket_cases = {
        DST_GAP_TIME: midnight,
        datetime(2025, 3, 9, 6): datetime(2025, 3, 9, 6),
    }
    check(
        lambda value: times.time_bucket_start(value, 6), bucket_cases, "timestamp_ntz"
    )


def test_duration_seconds_parses_iso_8601_durations(check):
    valid = {
        "PT4M13S": 253,
        "P0D": 0,
        "P1DT2H": 93_600,
        "P999999999D": 86_399_999_913_600,
    }
    invalid = ["P", "PT", "P1DT", "4:13", "pt4m", "PT1S1M", "PT1234567890S", " PT1S"]
    check(times.duration_seconds, valid | dict.fromkeys(invalid))


def test_split_list_removes_blanks_and_duplicates(check):
    cases = {" us, US,,gb\t\n": ["US", "GB"], "": [], "\xa0de": ["\xa0DE"]}
    check(lambda value: text.split_list(value, upper_case=True), cases)


def test_tag_list_extracts_normalized_strings_from_json_array(check):
    cases = {
        '["Pop ", "\\tPOP", "a, b", "É", " ", 5, ["x"]]': ["pop", "a, b", "é"],
        "[]": [],
    }
    check(
        text.tag_list,
        cases | dict.fromkeys(['"pop"', '["pop"]]', "{}", "['pop']", None]),
    )


def test_item_count_is_zero_without_an_array(check):
    cases = {
        '{"items": [1, null, {}]}': 3,
        '{"items": "[1]"}': 0,
        '{"items": {"a": 1}}': 0,
    }
    check(lambda value: item_count(parse_with_end_marker(value)), cases)


def test_nested_fields_serialize_as_compact_json_with_sorted_keys(check):
    cases = {
        '{"x": {"b": "\\u00e9\\n", "a": [1, null]}}': '{"a":[1,null],"b":"é\\n"}',
        "{}": None,
    }
    check(
        lambda value: get_json_field(parse_with_end_marker(value), "x", "string"), cases
    )


def test_error_messages_redact_api_keys(check):
    # The API keys in this test are fake.
    error = (
        'HTTP 403 for "https://x.example/v?a=1&key=MADE-UP_1": quota\n  in "f", line 3'
    )
    check(
        text.error_cause,
        {error: 'HTTP 403 for "<url>": quota', "/v?key=A1": "/v?key=***"},
    )
    masked = {"?key=A&monkey=B": "?key=***&monkey=B", "😀" * 2000: "😀" * 1000}
    check(text.storable_error, masked)
    assert text.format_error(OSError("/v?key=A1")) == "OSError: /v?key=***"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=50))
def test_decode_utf8_drops_same_bytes_as_python(spark, generated_values):
    values = [
        b"a\xffb",
        "~1�~0".encode(),
        b"\xf0\x9f",
        b"\xed\xa0\x80",
        b"~\xff1",
        *generated_values,
    ]
    df = spark.createDataFrame(pa.table({"value": values}))
    decoded = [row[0] for row in df.selectExpr(text.decode_utf8("value")).collect()]
    assert decoded == [value.decode(errors="ignore") for value in values]


@given(JSON_OBJECTS)
def test_literal_to_json_round_trips_any_json_object(value):
    assert json.loads(literal_to_json(repr(value))) == value


@pytest.mark.parametrize(
    "literal",
    [
        "",
        "[1]",
        "{'a': ",
        "{1: 2}",
        "{'a': 1, 'a': 2}",
        "{'a': (1,)}",
        "{'a': 1e999}",
        "{**{}}",
    ],
)
def test_literal_to_json_rejects_invalid_json_objects(literal):
    assert literal_to_json(literal) is None


def test_literal_to_json_never_executes_input(tmp_path):
    # Synthetic code injection payload.
    assert literal_to_json(f"{{'a': open('{tmp_path}/proof', 'w')}}") is None
    assert not (tmp_path / "proof").exists()
