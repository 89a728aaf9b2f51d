"""Tests for the Jaccard similarity join on word shingles."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.compare import assert_matches_sql_result
from tests.llm.corpus import (
    assert_columns_preserved,
    replace_random_words,
    create_partitioned_df,
    random_text,
    reference_components,
    with_conflicting_columns,
    words,
)
from trendmill.llm import queries
from trendmill.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    prefix_signatures,
)


def reference_shingle_set(text: str | None, n: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - n + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[i : i + n]) for i in starts)


def make_edge_case_texts(rng: Random) -> list:
    """Generate exact and near duplicates, a chain, a shared passage, and tiny and huge texts."""
    base_words = words(rng, 90)
    chain_words = words(rng, 400)
    long_words = words(rng, 40_000)
    texts = [
        replace_random_words(rng, base_words, rng.randint(0, 3)) for _ in range(420)
    ]
    texts += [chain_words[i : i + 100] for i in range(0, 300, 5)]
    texts += [rng.choices(["a", "B", "b"], k=rng.randint(1, 14)) for _ in range(120)]
    texts += [chain_words[:60] + words(rng, rng.randint(1, 12)) for _ in range(40)]
    texts += [long_words[:80]] * 120 + [long_words[:79]]
    texts += [
        long_words[100:],
        replace_random_words(rng, long_words[100:], 300),
        long_words[100:30_000],
    ]
    texts = [" ".join(text) for text in texts] + [
        None,
        None,
        "",
        " \n",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    return texts


def reference_links(
    shingle_sets: list[frozenset], percent: int
) -> dict[tuple[int, int], float]:
    return {
        (a, b): overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, as_on_a_cluster, n, percent):
    texts = make_edge_case_texts(Random(n))
    shingle_sets = [reference_shingle_set(text, n) for text in texts]
    links = reference_links(shingle_sets, percent)
    component_ids = reference_components(range(len(shingle_sets)), links)

    joined = jaccard_join(
        create_partitioned_df(spark, list(enumerate(texts))),
        shingle_words=n,
        threshold=percent / 100,
    )
    assert sorted(joined.documents.drop("digest").collect()) == [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component_ids.items()
    ]
    assert all(
        links[min(a, b), max(a, b)] == similarity
        for a, b, similarity in joined.links.collect()
    )


def test_links_and_link_counts_match_brute_force(spark, as_on_a_cluster):
    texts = make_edge_case_texts(Random(7))
    links = reference_links([reference_shingle_set(text, 5) for text in texts], 80)
    component_ids = reference_components(range(len(texts)), links)
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    representative_ids = {texts.index(text) for text in texts}

    joined = jaccard_join(
        create_partitioned_df(spark, list(enumerate(texts))), every_link=True
    )
    assert sorted(
        joined.documents.select("doc_id", "component_id", "n_links").collect()
    ) == [(doc_id, root, degrees[doc_id]) for doc_id, root in component_ids.items()]
    assert sorted(
        (min(a, b), max(a, b), similarity)
        for a, b, similarity in joined.links.collect()
    ) == [
        (*pair, similarity)
        for pair, similarity in links.items()
        if representative_ids.issuperset(pair)
    ]


def test_link_counts_include_duplicate_rows_and_null_keys(spark):
    text = random_text(Random(8), 100)
    rows = [(1, text), (1, text), (None, text + " more"), (2, None), (2, None)]
    joined = jaccard_join(
        with_conflicting_columns(create_partitioned_df(spark, rows)), every_link=True
    )
    actual = joined.documents.select("doc_id", "component_id", "n_links").collect()
    assert Counter(map(tuple, actual)) == {(1, 1, 2): 2, (None, 1, 2): 1, (2, 2, 0): 2}


@pytest.mark.parametrize(
    "least", [Fraction(3, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(least):
    rng = np.random.default_rng(11)
    for _ in range(400):
        size = rng.integers(1, 150)
        shingles = rng.integers(-(2**62), 2**62, size)
        frequencies = np.sort(
            rng.choice([2, 100, 1000], size, p=rng.dirichlet([0.4] * 3))
        )
        # Worst case for prefix filtering: the maximum allowed difference, early in the sort order.
        n_differences = int(size * (1 - least))
        diff_indices = rng.permutation(min(size, n_differences + rng.integers(0, 6)))[
            :n_differences
        ]
        signature_sets = []
        for removed_indices in np.split(
            diff_indices, [rng.integers(0, n_differences + 1)]
        ):
            subset = np.delete(shingles, removed_indices)
            signatures = prefix_signatures(
                len(subset), subset, np.delete(frequencies, removed_indices), least
            )
            signature_sets.append(
                {
                    signature
                    for signature, max_overlap in signatures
                    if max_overlap >= size - n_differences
                }
            )
        assert signature_sets[0] & signature_sets[1]


def test_sample_components_match_reference_sql(spark, sample_tables):
    result_df = queries.shingle_components(spark, sample_tables)
    assert_matches_sql_result(result_df, queries.SHINGLE_COMPONENTS_SQL, sample_tables)


def test_keeps_one_row_per_group_with_null_or_duplicate_keys(spark):
    text_a, text_b, text_c = (random_text(Random(seed), 100) for seed in range(3))
    expected_rows = [
        (1, text_a),
        (None, text_b),
        (1, text_c),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    duplicate_rows = [
        (1, text_a),
        (2, text_a + " more"),
        (None, text_a.upper()),
        (None, text_b),
    ]
    results = drop_near_duplicates(
        with_conflicting_columns(
            create_partitioned_df(spark, duplicate_rows + expected_rows)
        )
    ).collect()
    assert Counter(row[:2] for row in results) == Counter(expected_rows)
    assert_columns_preserved(results)


@pytest.mark.parametrize("every_link", [False, True])
def test_empty_input_returns_no_rows(spark, every_link):
    joined = jaccard_join(create_partitioned_df(spark, []), every_link=every_link)
    assert joined.documents.collect() == joined.links.collect() == []
