"""Tests for mixing sources according to target weights."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_partitioned_df,
    with_conflicting_columns,
)
from trendmill.llm import queries
from trendmill.llm.mixing import plan_mix, upsample_documents, weights_by_name

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            source: weights[source]
            for source in sorted_sources
            if source not in capped_targets
        }
        shares = {
            source: remaining_budget * w / sum(uncapped_weights.values())
            for source, w in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def test_redistributes_excess_budget_and_meets_targets(spark):
    rng = Random(3)
    doc_counts = {"Z": 30, "a": 900, "b": 400, "Ａ": 120, "😀": 300, None: 200}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = [
        (doc_id, " w\t" * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs += [(None, "a\xa0b c", "a"), docs[50], (5000, None, "a"), (5001, "", "empty")]
    docs += [(5002, "w " * 50_000, "long")]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, docs, SCHEMA))
    plan_df = queries.plan_training_mix(docs_df)
    results = plan_df.collect()

    assert len(results) == len(docs)
    assert_columns_preserved(results, replaced=["size"])
    sizes = defaultdict(int)
    sampled_sizes = defaultdict(int)
    for row in results:
        assert row.size == len((row.text or "").encode().split())
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = reference_targets(sizes)
    for row in results:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampling_rate = row.target / row.source_size if row.source_size else 0
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 2
    assert all(
        sampled_sizes[source] == pytest.approx(targets[source], rel=0.02)
        for source in doc_counts
    )

    expected = Counter(
        (row.doc_id, copy) for row in results for copy in range(row.copies)
    )
    rerun_df = upsample_documents(queries.plan_training_mix(docs_df.repartition(5)))
    assert Counter((row.doc_id, row.copy) for row in rerun_df.collect()) == expected
    assert "Python" not in rerun_df._jdf.queryExecution().executedPlan().toString()


def test_excludes_unlisted_sources_and_respects_max_epochs(spark):
    docs_df = create_partitioned_df(
        spark, [(1, "a b", "books"), (2, "c d e", "web"), (3, "f", None)], SCHEMA
    )
    plan_df = plan_mix(docs_df, weights_by_name({"books": 1}), budget=10, max_epochs=3)
    assert {row.doc_id: (row.target, row.copies) for row in plan_df.collect()} == {
        1: (6, 3),
        2: (0, 0),
        3: (0, 0),
    }


def test_sample_sources_meet_targets_within_tolerance(spark, sample_tables):
    totals_df = (
        queries.source_mix(spark, sample_tables)
        .groupBy("source", "target")
        .sum("size", "taken")
    )
    rows = totals_df.collect()
    targets = reference_targets({source: size for source, _, size, _ in rows})
    for source, target, _, sampled_size in rows:
        assert target == pytest.approx(
            targets[source]
        ) and sampled_size == pytest.approx(target, rel=0.05)


def test_empty_input_returns_empty_mix(spark):
    assert (
        upsample_documents(
            queries.plan_training_mix(create_partitioned_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
