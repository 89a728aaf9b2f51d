"""Tests that compare the skew-handling operators with naive reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trendmill.operators import centrality, components, pairs, salted
from trendmill.operators.ordered import with_window_columns, with_rank
from trendmill.operators.quantiles import exact_quantiles
from trendmill.operators.ranking import SortKey, top_per_key
from trendmill.operators.versions import build_scd2_versions

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, rare other keys (including null) and many tied values."""
    return spark.range(2000).selectExpr(
        "id",
        "IF(id % 2 = 0, -1, nullif(id % 37, 0)) AS key",
        "CAST(nullif(pmod(hash(id), 50), 7) AS DOUBLE) AS value",
    )


def max_task_share(df) -> float:
    rows_per_task = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_native_window_and_split_hot_key(skewed, keys):
    result = with_window_columns(
        skewed,
        keys,
        [SortKey("value", descending=True), SortKey("id")],
        previous={"before": "value"},
        following={"after": "id"},
        running={"so_far": "id"},
        totals={"size": "1"},
    )
    partition_clause = "PARTITION BY key" if keys else ""
    window = f"OVER ({partition_clause} ORDER BY value DESC NULLS LAST, id)"
    window_exprs = (f"lag(value) {window}", f"lead(id) {window}", f"sum(id) {window}")
    expected = skewed.selectExpr(
        "*", *window_exprs, f"count(*) OVER ({partition_clause})"
    )
    assert_same_rows(result.collect(), expected.collect())
    assert max_task_share(result) < 0.5


def test_ties_share_a_rank(skewed):
    expected = skewed.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY value NULLS LAST)"
    )
    result = with_rank(skewed, ["key"], SortKey("value"), "rank", "id")
    assert_same_rows(result.collect(), expected.collect())


def test_group_aggregates_match_native_window_and_split_hot_key(skewed):
    result = salted.with_group_aggregates(
        skewed, "key", "id", sums={"a": "id"}, minima={"b": "value"}
    )
    window = "OVER (PARTITION BY key)"
    expected = skewed.selectExpr("*", f"sum(id) {window}", f"min(value) {window}")
    assert_same_rows(result.collect(), expected.collect())
    assert max_task_share(result) < 0.25 < max_task_share(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
@pytest.mark.parametrize("limit", [0, 10_000], ids=["salted", "broadcast"])
def test_lookup_join_matches_native_join_when_salted_or_broadcast(
    skewed, monkeypatch, how, limit
):
    monkeypatch.setattr(salted, "BROADCAST_BYTES", limit)
    lookup_df = skewed.where("id < 40").groupBy("key").count().where("NOT key <=> 5")
    result = salted.lookup_join(skewed, lookup_df, ["key"], "id", how)
    expected = skewed.join(
        lookup_df.toDF("other", "count"), F.expr("key <=> other"), how
    )
    assert_same_rows(result.collect(), expected.drop("other").collect())
    if not limit:
        assert max_task_share(result) < 0.3 < max_task_share(expected)


def test_weighted_quantiles_match_numpy(skewed):
    values_by_key = {}
    for row_id, key, value in skewed.where("value IS NOT NULL").collect():
        values_by_key.setdefault(key, []).extend([value] * (1 + row_id % 3))
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    assert_same_rows(
        exact_quantiles(
            skewed, ["key"], "value", quantiles, weight="1 + id % 3"
        ).collect(),
        [
            (key, *np.quantile(values_by_key[key], list(quantiles.values())).tolist())
            for key in values_by_key
        ],
    )


def test_top_per_key_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, None), (None, 3), (1, None)], "key int, n int"
    )
    top_df = top_per_key(df, ["key"], [SortKey("n", descending=True)], 2)
    assert_same_rows(top_df.collect(), [(None, 3, 1), (None, 1, 2), (1, None, 1)])


def test_reverting_to_earlier_value_creates_new_scd2_version(spark):
    snapshots = [
        (1, time, title) for time, title in enumerate([None, None, "a", "a", "b", "a"])
    ]
    df = spark.createDataFrame(snapshots, "k int, t int, x string")
    assert_same_rows(
        build_scd2_versions(df, ["k"], "t", ["x"]).collect(),
        [
            (1, 1, None, 0, 2),
            (1, 2, "a", 2, 4),
            (1, 3, "b", 4, 5),
            (1, 4, "a", 5, None),
        ],
    )


def test_member_pairs_are_complete_across_tiles(spark):
    rng = random.Random(1)
    set_sizes = [
        0,
        1,
        2,
        5,
        pairs.TILE_WIDTH,
        pairs.TILE_WIDTH + 1,
        2 * pairs.TILE_WIDTH + 3,
    ]
    sets = [sorted(rng.sample(range(140), size)) for size in set_sizes] * 2
    pairs_df = pairs.member_pairs(
        spark.createDataFrame(zip(sets), "members array<int>")
    )
    expected = Counter(pair for members in sets for pair in combinations(members, 2))
    assert_same_rows(
        pairs_df.groupBy("low", "high").sum("weight").collect(),
        [(*pair, count) for pair, count in expected.items()],
    )


@pytest.mark.parametrize("edges_per_task", [100, 1000])
def test_connected_components_handles_long_chain_hub_and_cycles(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "LOCAL_EDGES", edges_per_task)
    chain = random.Random(1).sample(range(1000, 1300), 300)
    hub_edges = [(600, leaf) for leaf in range(500, 700)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *hub_edges,
        (1, 1),
        (3, 2),
        (2, 3),
        (4, None),
    ]
    roots_df = components.connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    nodes_by_root = {1000: range(1001, 1300), 500: range(501, 700), 2: [3]}
    assert_same_rows(
        roots_df.collect(),
        [(node, root) for root in nodes_by_root for node in nodes_by_root[root]],
    )


@pytest.mark.parametrize("broadcast_scores", [0, 100])
def test_member_pagerank_with_hub_matches_power_iteration(
    spark, monkeypatch, broadcast_scores
):
    monkeypatch.setattr(centrality, "BROADCAST_SCORES", broadcast_scores)
    monkeypatch.setattr(centrality, "SETS_PER_LANE", 4)
    rng = random.Random(1)
    sets = [
        ([0, *rng.sample(range(1, 9), rng.randint(1, 4))], 1 + n % 3) for n in range(30)
    ]
    weights = np.zeros((9, 9))
    for members, weight in sets:
        weights[np.ix_(members, members)] += weight
    np.fill_diagonal(weights, 0)
    scores = np.full(9, 1 / 9)
    for _ in range(5):
        scores = 0.15 / 9 + 0.85 * weights @ (scores / weights.sum(axis=0))

    rows = [(n, len(ms), weight, m) for n, (ms, weight) in enumerate(sets) for m in ms]
    memberships_df = spark.createDataFrame(
        rows, "set_id int, set_size int, weight int, member int"
    )
    ranks_df = centrality.member_pagerank(memberships_df, "member", iterations=5)
    assert_same_rows(ranks_df.collect(), enumerate(scores.tolist()))
