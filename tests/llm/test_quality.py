"""Tests for the quality classifier."""

import zlib
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_partitioned_df,
    random_text,
    with_conflicting_columns,
    words,
)
from trendmill.llm import queries
from trendmill.llm.quality import (
    fit_hinge,
    log_count_ratios,
    score_quality,
    train_quality,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(rng: Random) -> str:
    """Return deliberately corrupted text: all caps with exclamation marks, or one repeated word."""
    tokens = words(rng, 60)
    return (
        "!! ".join(tokens).upper() if rng.random() < 0.5 else " ".join(tokens[:1] * 60)
    )


def test_predicts_held_out_labels(spark, sample_tables):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_tables).collect()
    }
    assert len(scores) == queries.read(spark, sample_tables, "documents").count()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = queries.read(spark, sample_tables, "labels").collect()
    for label in (0, 1):
        class_rows = [scores[row.doc_id] for row in labels if row.quality == label]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            >= 0.9
        )


def test_handles_edge_case_rows_and_labels(spark):
    rng = Random(1)
    docs = [
        (n, random_text(rng, 60) if n % 2 else make_low_quality_text(rng))
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(80)]
    labels += [
        (None, 0),
        (100, None),
        (101, 7),
        (1, 1),
        (1, 0),
        (103, 0),
        (103, 1),
        (999, 1),
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, docs[1][1]),
        docs[1],
        (202, random_text(rng, 100_000)),
    ]
    df = with_conflicting_columns(create_partitioned_df(spark, docs + edge_cases))
    model = train_quality(
        df,
        with_conflicting_columns(create_partitioned_df(spark, labels, LABEL_SCHEMA)),
        max_fit_rows=60,
    )
    results = score_quality(df, model).collect()

    assert len(results) == len(docs + edge_cases)
    assert_columns_preserved(results, replaced=["score"])
    by_id = {row.doc_id: row for row in results}
    assert (
        all(by_id[n].predicted == n % 2 for n in range(80, 120))
        and by_id[202].predicted == 1
    )
    assert by_id[200].score == by_id[201].score and by_id[None].score == by_id[1].score


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    df = create_partitioned_df(spark, [(1, "one text"), (2, None)])
    model = train_quality(df, create_partitioned_df(spark, labels, LABEL_SCHEMA))
    assert [row.predicted for row in score_quality(df, model).collect()] == [
        predicted
    ] * 2
    assert score_quality(create_partitioned_df(spark, []), model).collect() == []


def test_log_count_ratios_favour_class_with_higher_feature_frequency():
    ratios = log_count_ratios(
        np.array([[0.0, 90.0], [10.0, 0.0], [0.0, 0.0]]), smoothing=1
    )
    assert ratios[0] > 1 and ratios[1] < -1 and ratios[2] == pytest.approx(0, abs=1e-6)


def test_fit_hinge_reaches_local_minimum():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((40, 6)) < 0.5
    ratios = rng.normal(size=6).astype(np.float32)
    signs = np.where(feature_mask[:, 0] ^ (rng.random(40) < 0.2), 1.0, -1.0)
    vectors = feature_mask * ratios
    vectors = np.c_[
        vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True) + 1), np.ones(40)
    ]

    def objective(weights):
        return (
            weights @ weights / 2
            + 2 * np.maximum(1 - signs * (vectors @ weights), 0).sum()
        )

    feature_indices = [np.flatnonzero(row) for row in feature_mask]
    fitted = np.append(
        *fit_hinge(
            feature_indices, signs, ratios, cost=2, max_passes=3000, tolerance=1e-7
        )
    )
    perturbations = rng.normal(size=(500, 7)) / 50
    assert objective(fitted) <= min(
        objective(fitted + delta) for delta in perturbations
    )
