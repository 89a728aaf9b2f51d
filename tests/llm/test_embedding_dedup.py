"""Tests for embedding-based near-duplicate detection."""

import numpy as np
import pytest

from tests.llm.corpus import (
    create_partitioned_df,
    reference_components,
    with_conflicting_columns,
)
from trendmill.llm.embedding_dedup import cluster_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    noise = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise


def reference_links(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return adjacency


@pytest.mark.parametrize("offset", [0.0, 0.8])
def test_recalls_pairs_at_threshold_without_false_positives(spark, offset):
    rng = np.random.default_rng(6)
    base = normalize_vectors(rng.normal(size=(1200, 48)) + offset)
    vectors = np.vstack(
        [
            base,
            random_vectors_at_cosine(rng, base[:600], 0.9001),
            random_vectors_at_cosine(rng, base[600:], 0.8999),
        ]
    )
    df = create_partitioned_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    results = sorted(cluster_embeddings(df, leaf_size=32, max_fit_rows=500).collect())
    actual = np.array([row.n_links for row in results])
    expected = reference_links(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum() > 0


def test_dense_clusters_duplicates_and_chains_match_reference(spark, as_on_a_cluster):
    rng = np.random.default_rng(7)
    base = normalize_vectors(rng.normal(size=(300, 32)))
    large_cluster, small_cluster = (
        np.repeat(base[i : i + 1], count, axis=0) for i, count in ((0, 400), (1, 6))
    )
    chain = [base[2:3]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.94))
    vectors = np.vstack(
        [
            base,
            random_vectors_at_cosine(rng, large_cluster, 0.995),
            random_vectors_at_cosine(rng, large_cluster[:40], 0.95),
            random_vectors_at_cosine(rng, small_cluster, 0.99),
            *chain,
            *[base[3:5]] * 50,
            3 * base[3:4],
        ]
    )
    df = create_partitioned_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    results = cluster_embeddings(df, leaf_size=16, recall=0.9999, spill=0.3).collect()

    adjacency = reference_links(vectors)
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert sorted(results) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in component_ids.items()
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = list(enumerate(invalid_vectors * 2))
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(rows))]
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (21, [1e-300, 0.0]),
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    rows += [
        (30, [1.0, 0.0, 0.0]),
        (31, [2.0, 0.0, 0.1]),
        (None, [-1.0, 0.0]),
        (32, [1.0] * 5000),
    ]
    expected += [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (None, 0, None, True),
        (32, 0, 32, True),
    ]
    results = cluster_embeddings(
        with_conflicting_columns(create_partitioned_df(spark, rows, SCHEMA))
    ).collect()
    assert sorted(map(tuple, results), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(create_partitioned_df(spark, [], SCHEMA)).collect() == []
