"""Tests for cross-document passage deduplication."""

import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    replace_random_words,
    create_partitioned_df,
    with_conflicting_columns,
    words,
)
from trendmill.llm import passages, records
from trendmill.llm.compact_windows import (
    PassageDedupConfig,
    aligned_overlaps,
    band_intervals,
    compact_windows,
    max_partner_sizes,
    count_distinct_shingles,
    mark_similar_windows,
    can_add_marks,
    similar_windows,
)
from trendmill.llm.passages import remove_repeated_passages
from trendmill.llm.words import (
    RaggedArray,
    bounds_from_sizes,
    mix64,
    ngrams,
    split_words,
)
from trendmill.operators import salted

SEQUENCES = st.lists(st.lists(st.integers(0, 12), max_size=30), min_size=1, max_size=4)


def to_ragged(sequences) -> RaggedArray:
    values = np.array([value for seq in sequences for value in seq], np.uint64)
    return RaggedArray(values, bounds_from_sizes([len(seq) for seq in sequences]))


def window_starts(hashes: RaggedArray, width: int) -> list[int]:
    ranges = zip(hashes.bounds, hashes.bounds[1:], strict=False)
    return [start for first, end in ranges for start in range(first, end - width + 1)]


@settings(deadline=None)
@given(SEQUENCES, st.integers(1, 6))
def test_each_window_belongs_to_one_compact_window_around_its_minimum(sequences, width):
    hashes, starts = to_ragged(sequences), []
    for left, centre, right in zip(*compact_windows(hashes, width), strict=True):
        assert hashes.values[centre] == hashes.values[left:right].min()
        starts += [i for i in range(left, right - width + 1) if i <= centre < i + width]
    assert starts == window_starts(hashes, width)


@settings(deadline=None)
@given(SEQUENCES)
def test_windows_with_equal_sets_get_equal_signatures(sequences):
    rule = PassageDedupConfig(min_words=4, shingle_words=1)
    tokens = to_ragged(sequences)
    shingles = RaggedArray(mix64(tokens.values), tokens.bounds)
    signatures = {}
    starts = []
    for signature, _, first, last in zip(
        *band_intervals(shingles, rule, 1), strict=True
    ):
        for i in range(first, last + 1):
            starts.append(i)
            window = frozenset(tokens.values[i : i + 4])
            assert signatures.setdefault(window, signature) == signature
    assert starts == window_starts(shingles, 4)


def test_similar_windows_uses_jaccard_similarity():
    left, right = np.random.default_rng(12).integers(0, 6, (2, 300, 8))
    expected = [
        len({*a} & {*b}) / len({*a, *b}) >= 0.8
        for a, b in zip(left, right, strict=True)
    ]
    assert similar_windows(left, right, 0.8).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.none() | st.integers(0, 9)), max_size=30)
)
def test_mark_similar_windows_matches_brute_force(pairs):
    rule = PassageDedupConfig(min_words=6, shingle_words=1, threshold=0.6)
    target = [a for a, _ in pairs]
    partner = [a if b is None else b for a, b in pairs]
    expected, marked = np.zeros((2, len(target)), bool)
    for i in range(len(target) - 5):
        target_set = set(target[i : i + 6])
        partner_set = set(partner[i : i + 6])
        if len(target_set & partner_set) / len(target_set | partner_set) >= 0.6:
            shared = [pos for pos in range(i, i + 6) if target[pos] in partner]
            expected[shared[0] : shared[-1] + 1] = True
    mark_similar_windows(np.array(target), np.array(partner), marked, rule)
    assert marked.tolist() == expected.tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.none() | st.integers(0, 9), st.booleans()),
        min_size=6,
    )
)
def test_can_add_marks_has_no_false_negatives(entries):
    rule = PassageDedupConfig(min_words=6, shingle_words=1, threshold=0.6)
    target, partner = np.array([(a, a if b is None else b) for a, b, _ in entries]).T
    before = np.array([is_marked for *_, is_marked in entries])
    marked = before.copy()
    min_overlap = rule.threshold * count_distinct_shingles(target, rule.width)
    mark_similar_windows(target, partner, marked, rule)
    assert (marked == before).all() or can_add_marks(
        np.isin(target, partner), before, min_overlap, rule
    ).any()


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 15), min_size=4, max_size=9)] * 2, st.integers(-3, 3))
def test_aligned_overlaps_is_an_upper_bound(target, partner, shift):
    matches = [
        partner.index(shingle) if shingle in partner else -1 for shingle in target
    ]
    partner_args = matches, shift, len(partner), len(set(partner)) < len(partner)
    _, (overlaps,) = aligned_overlaps(*(np.array([value]) for value in partner_args), 4)
    for i in range(max(shift, 0), min(len(target), len(partner) + shift) - 3):
        assert overlaps[i] >= len(
            {*target[i : i + 4]} & {*partner[i - shift : i - shift + 4]}
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.none() | st.integers(0, 9), st.booleans()),
        min_size=6,
    )
)
def test_partner_that_adds_marks_passes_size_filter_and_tile_verification(entries):
    rule = PassageDedupConfig(min_words=7, shingle_words=2, threshold=0.6)
    target, partner = np.array([(a, a if b is None else b) for a, b, _ in entries]).T
    before = np.array([is_marked for *_, is_marked in entries] + [True])
    marked = before.copy()
    max_sizes = max_partner_sizes(target, np.isin(target, partner), before, rule)
    mark_similar_windows(target, partner, marked, rule)
    min_distinct = min(len({*partner[i : i + 6]}) for i in range(len(partner) - 5))
    assert min_distinct == count_distinct_shingles(partner, rule.width).min()
    assert (marked == before).all() or max_sizes.max() >= min_distinct
    members = {
        **dict.fromkeys(("anchor", "lead", "side"), [0, 0]),
        "is_partner": [True, False],
        "least": [min_distinct, None],
        "shingles": [partner, target],
        "unmarked": [None, np.flatnonzero(~before)],
    }
    matches = passages._verify_tile_matches(
        pa.record_batch(members), np.array([0, 2]), rule
    )
    assert [word for _, word, _ in matches] == np.flatnonzero(marked != before).tolist()


def behind_quotes(rng):
    """Generate near-duplicates whose signatures first occur in earlier quotes of their sources."""
    docs = []
    for _ in range(12):
        passage = words(rng, 60)
        for start in (0, 10, 20):
            docs.append(words(rng, 20) + passage[start : start + 40] + words(rng, 20))
        near_duplicate = passage[:30] + ["changed"] + passage[rng.choice([30, 31]) :]
        docs += [
            words(rng, rng.randint(0, 9)) + text
            for text in (passage, passage, near_duplicate)
        ]
    return docs


def drifting_families(rng):
    """Generate chains of documents, each a copy of the previous one with one word replaced."""
    docs = []
    for length in (60, 70, 90):
        docs.append(words(rng, length))
        for _ in range(25):
            docs.append(replace_random_words(rng, docs[-1], 1))
    return docs


def reference_near_duplicate_words(docs, rule):
    """Yield each document's required and allowed removals, computed with Python sets.

    Required word positions are marked by any earlier occurrence of the same signature and form
    runs of at least ``min_words``. Allowed positions lie in a window similar to any earlier window.
    """

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap / (len(left) + len(right) - overlap) >= rule.threshold

    occurrences = defaultdict(list)
    windows_by_shingle = defaultdict(set)
    for doc_id, doc in enumerate(docs):
        shingles = ngrams(
            split_words(pa.array([" ".join(doc)])).hashes, rule.shingle_words
        )
        hashes, starts = shingles.values.tolist(), range(len(doc) - rule.min_words + 1)
        windows = {i: frozenset(hashes[i : i + rule.width]) for i in starts}
        marked = set()
        bands = [band_intervals(shingles, rule, band) for band in range(rule.bands)]
        columns = map(np.concatenate, zip(*bands, strict=True))
        for signature, anchor, first, last in zip(*columns, strict=True):
            for source_id, source_anchor, source_windows in occurrences[signature]:
                for i in range(first, last + 1):
                    source_window = source_windows.get(
                        i + source_anchor - anchor, frozenset()
                    )
                    if source_id < doc_id and is_similar(windows[i], source_window):
                        shared = [
                            n
                            for n in range(i, i + rule.width)
                            if hashes[n] in source_window
                        ]
                        marked.update(range(shared[0], shared[-1] + rule.shingle_words))
            occurrences[signature].append((doc_id, anchor, windows))
        candidates = set().union(*(windows_by_shingle[shingle] for shingle in hashes))
        required, allowed = set(), set()
        for i, window in windows.items():
            span = set(range(i, i + rule.min_words))
            required |= span if span <= marked else set()
            allowed |= (
                span
                if any(is_similar(window, other) for other in candidates)
                else set()
            )
            for shingle in window:
                windows_by_shingle[shingle].add(window)
        yield required, allowed


@pytest.mark.parametrize(
    ("corpus", "block_rows"), [(behind_quotes, 256), (drifting_families, 3)]
)
def test_finds_near_duplicates_of_any_earlier_occurrence(
    spark, as_on_a_cluster, monkeypatch, corpus, block_rows
):
    monkeypatch.setattr(passages, "BLOCK_ROWS", block_rows)
    docs = corpus(Random(15))
    df = create_partitioned_df(
        spark, [(n, " ".join(doc)) for n, doc in enumerate(docs)]
    )
    results = sorted(remove_repeated_passages(df).collect())
    false_negatives = false_positives = 0
    for row, (required, allowed) in zip(
        results, reference_near_duplicate_words(docs, PassageDedupConfig()), strict=True
    ):
        removed = {i for span in row.spans for i in range(*span[:2])}
        false_negatives = false_negatives + len(required - removed)
        false_positives = false_positives + len(removed - allowed)
        assert all(max(span.source_ids) < row.doc_id for span in row.spans)
    assert (false_negatives, false_positives) == (0, 0)
    sources = {
        source for row in results for span in row.spans for source in span.source_ids
    }
    assert sources and sources == {row.doc_id for row in results if row.is_source}


def test_shared_footer_in_repetitive_texts_fetches_no_unrelated_partners(
    spark, monkeypatch
):
    stored_dfs = {}
    original_stored = passages.stored
    rng = Random(16)

    def spy_stored(df, label):
        stored_dfs[label] = original_stored(df, label)
        return stored_dfs[label]

    monkeypatch.setattr(passages, "stored", spy_stored)
    # Synthetic documents sharing a footer: unrelated ones first, then ones that repeat one word.
    footer = words(rng, 30)
    docs = [[f"{n}-{i}" for i in range(40)] + footer for n in range(60)]
    docs += [[f"spam{n}"] * 40 + footer for n in range(5)]
    df = create_partitioned_df(
        spark, [(n, " ".join(doc)) for n, doc in enumerate(docs)]
    )
    assert remove_repeated_passages(df).where("removed_words > 0").isEmpty()
    assert stored_dfs["partners"].where("doc < 60").count() == 0


def test_text_column_is_not_shuffled_when_lookups_exceed_broadcast_threshold(
    spark, as_on_a_cluster, monkeypatch, capsys
):
    original_expand = passages.expand
    tables_before = spark.catalog.listTables("default")

    def explain_and_expand(df, *args):
        df.explain("formatted")
        return original_expand(df, *args)

    monkeypatch.setattr(passages, "expand", explain_and_expand)
    monkeypatch.setattr(salted, "BROADCAST_BYTES", 0)
    docs = behind_quotes(Random(17))
    df = create_partitioned_df(
        spark, [(n, " ".join(doc)) for n, doc in enumerate(docs)]
    )
    results = sorted(remove_repeated_passages(df).collect())
    exchanges = re.findall(r"Exchange\nInput.*", capsys.readouterr().out)
    assert exchanges and not [
        columns for columns in exchanges if re.search(r"\btext#", columns)
    ]
    for row, (required, allowed) in zip(
        results, reference_near_duplicate_words(docs, PassageDedupConfig()), strict=True
    ):
        assert (
            required <= {i for span in row.spans for i in range(*span[:2])} <= allowed
        )
    assert spark.catalog.listTables("default") == tables_before


def test_context_shingles_are_never_materialized(spark, monkeypatch):
    schemas, original_stored = {}, passages.stored

    def spy_stored(df, label):
        schemas[label] = df.schema.simpleString()
        return original_stored(df, label)

    monkeypatch.setattr(passages, "stored", spy_stored)
    df = create_partitioned_df(
        spark, [(n, " ".join(doc)) for n, doc in enumerate(behind_quotes(Random(19)))]
    )
    assert not remove_repeated_passages(df).where("removed_words > 0").isEmpty()
    assert {"undecided", "partners"} <= set(schemas)
    assert [label for label, schema in schemas.items() if "shingles" in schema] == []


def test_tile_batches_are_size_bounded_and_do_not_change_results(spark, monkeypatch):
    batch_bytes = []
    original_words_in_tiles = passages._words_in_tiles

    def spy_words_in_tiles(members_df, rule):
        batch_bytes.append(members_df.selectExpr("sum(8 * size(shingles))").first()[0])
        return original_words_in_tiles(members_df, rule)

    monkeypatch.setattr(passages, "_words_in_tiles", spy_words_in_tiles)
    monkeypatch.setattr(passages, "BLOCK_ROWS", 3)
    docs = drifting_families(Random(20))
    df = create_partitioned_df(
        spark, [(n, " ".join(doc)) for n, doc in enumerate(docs)]
    )
    expected = sorted(remove_repeated_passages(df).collect())
    total_bytes = batch_bytes.pop()
    assert not batch_bytes
    monkeypatch.setattr(passages, "LEAST_WAVE_BYTES", total_bytes / 3)
    assert sorted(remove_repeated_passages(df).collect()) == expected
    assert sum(batch_bytes) == total_bytes and max(batch_bytes) <= total_bytes / 3


def test_windows_of_verified_duplicates_are_not_reshuffled(spark, monkeypatch):
    counts = {}
    original_ngrams_within = passages._ngrams_within

    def spy_ngrams_within(marked_df, runs_col, size):
        texts, emit, counts[runs_col] = original_ngrams_within(
            marked_df, runs_col, size
        )
        return texts, emit, counts[runs_col]

    monkeypatch.setattr(passages, "_ngrams_within", spy_ngrams_within)
    monkeypatch.setattr(records, "PROBE_SHARE", 1.0)
    # Synthetic copies of one text, then of a near-duplicate whose changed windows become hot keys
    # that get split.
    passage = words(Random(18), 149)
    docs = [passage] * 20 + [passage[:74] + ["changed"] + passage[75:]] * 10
    df = create_partitioned_df(
        spark, [(n, " ".join(doc)) for n, doc in enumerate(docs)]
    )
    results = sorted(remove_repeated_passages(df).collect())
    assert counts["shared"] == 100 + 10 * 50
    spans = [[(*span[:2], span.source_ids) for span in row.spans] for row in results]
    assert spans == [[]] + [[(0, 149, [0])]] * 29


def test_exact_duplicates_match_sequential_scan(spark, as_on_a_cluster):
    rng, docs = Random(13), []

    def add_doc_containing(passage):
        prefix, suffix = (
            [f"{len(docs)}{word}" for word in words(rng, 30)] for _ in range(2)
        )
        docs.append(
            prefix[: rng.randint(0, 30)] + passage + suffix[: rng.randint(0, 30)]
        )

    for length in [49, 50, 50, 50, 50, 51, 80, 700]:
        passage = words(rng, length)
        # Earlier documents quote most of the passage, so its signatures first occur in them.
        for quote in (passage[:44], passage[-44:], passage, passage):
            add_doc_containing(quote)
    hot_passage = words(rng, 60)
    for _ in range(400):
        add_doc_containing(hot_passage)
    for repeats in (30, 2000, 70):
        add_doc_containing(["la", "di"] * repeats)
    add_doc_containing(words(rng, 60) * 2)
    add_doc_containing(words(rng, 60_000) + hot_passage)

    seen, expected = set(), []
    for doc in docs:
        windows = [hash(tuple(doc[i : i + 50])) for i in range(len(doc) - 49)]
        expected.append(
            {
                i + n
                for i, window in enumerate(windows)
                if window in seen
                for n in range(50)
            }
        )
        seen.update(windows)
    df = create_partitioned_df(
        spark, [(n, " ".join(doc)) for n, doc in enumerate(docs)]
    )
    results = sorted(remove_repeated_passages(df).collect())
    for row, doc, repeated in zip(results, docs, expected, strict=True):
        assert {i for span in row.spans for i in range(*span[:2])} == repeated
        assert row.text.split() == [
            word for i, word in enumerate(doc) if i not in repeated
        ]
        assert row.removed_words == len(repeated)


def test_handles_near_duplicates_and_edge_case_rows(spark):
    rng = Random(14)
    source = words(rng, 300)
    unrelated_text = " ".join(words(rng, 80))
    near_duplicate = (
        source[:60]
        + ["changed"]
        + source[61:150]
        + ["added"]
        + source[150:240]
        + source[241:]
    )
    dissimilar = [word if i % 12 else "other" for i, word in enumerate(source)]
    source_text = "\n".join(source)
    expected = [
        (1, source_text, source_text, [], True),
        (
            2,
            f"Ünï 😀  {' '.join(near_duplicate).upper()}\tend",
            "Ünï 😀  \tend",
            [(2, 302, [1])],
            False,
        ),
        (3, " ".join(dissimilar), " ".join(dissimilar), [], False),
        (None, source_text, "", [(0, 300, [1])], False),
        (4, unrelated_text, unrelated_text, [], False),
        (4, unrelated_text, unrelated_text, [], False),
        (5, None, None, [], False),
        (6, "", "", [], False),
    ]
    df = with_conflicting_columns(
        create_partitioned_df(spark, [row[:2] for row in expected])
    )
    results = remove_repeated_passages(df).collect()
    actual = [
        (
            row.doc_id,
            row.text,
            [(*span[:2], span.source_ids) for span in row.spans],
            row.is_source,
        )
        for row in results
    ]
    assert sorted(actual, key=repr) == sorted(
        ((row[0], *row[2:]) for row in expected), key=repr
    )
    assert_columns_preserved(results, replaced=["spans"])


def test_is_source_flags_only_the_copied_text_with_duplicate_or_null_keys(spark):
    first, second, third = (" ".join(words(Random(seed), 80)) for seed in range(3))
    rows = [
        (1, first),
        (1, second),
        (2, first),
        (None, f"{third} a"),
        (None, f"{third} b"),
    ]
    results = remove_repeated_passages(create_partitioned_df(spark, rows)).collect()
    keyed_results = {
        (row.doc_id, row.text): row.is_source for row in results if row.doc_id
    }
    assert keyed_results == {(1, first): True, (1, second): False, (2, ""): False}
    null_key_results = [
        (row.removed_words, row.is_source) for row in results if row.doc_id is None
    ]
    assert sorted(null_key_results) == [(0, True), (80, False)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_partitioned_df(spark, [])).collect() == []
