"""Tests for the Bloom filter join of wide rows to a table that is too large to broadcast."""

from collections import Counter

import pytest

from trendmill.operators import salted


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(salted, "BROADCAST_BYTES", -1)


@pytest.mark.parametrize(
    ("how", "words"),
    [("inner", 1000), ("semi", 1000), ("left", 1000), ("left", 8), ("left", 1)],
)
def test_matches_plain_join_regardless_of_filter_saturation(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(salted, "FILTER_WORDS", words)
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id DIV 2 END AS key"
    df = spark.range(3000).selectExpr("id", key_expr, "id % 2 AS part")
    lookup_df = spark.range(100).selectExpr(
        "nullif(7 * id, 0) AS key", "id % 2 AS part", "-id AS n"
    )
    join_condition = df.key.eqNullSafe(lookup_df.key) & (df.part == lookup_df.part)
    expected_df = df.join(lookup_df, join_condition, how).drop(
        lookup_df.key, lookup_df.part
    )

    actual_df = salted.bloom_filter_join(df, lookup_df, ["key", "part"], "id", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_filters_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(salted, "salted_join", lambda df, *_: df)
    shuffle_input_df = salted.bloom_filter_join(
        spark.range(105_000), spark.range(5000), ["id"], "id"
    )
    assert 5000 <= shuffle_input_df.count() < 6000


@pytest.mark.parametrize(
    ("own", "other"),
    [("1", "1L"), ("-0D", "0D"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_equal_join_keys_match_across_representations(spark, own, other):
    df, lookup_df = (
        spark.range(1).selectExpr(f"{key_expr} AS key") for key_expr in (own, other)
    )
    assert salted.bloom_filter_join(df, lookup_df, ["key"], "key").count() == 1


def test_left_join_with_empty_lookup_returns_nulls(spark):
    lookup_df = spark.range(0).selectExpr("id", "'x' AS value")
    actual_df = salted.bloom_filter_join(
        spark.range(2), lookup_df, ["id"], "id", "left"
    )
    assert sorted(actual_df.collect()) == [(0, None), (1, None)]
