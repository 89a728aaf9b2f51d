"""Tests for benchmark contamination detection. The benchmark items are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    create_partitioned_df,
    random_text,
    with_conflicting_columns,
    words,
)
from trendmill.llm.decontamination import find_leaks, greedy_string_tiling
from trendmill.llm.words import mix64
from trendmill.operators import salted

BENCHMARK_SCHEMA = "item_id long, text string"
TOKEN_LISTS = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = [*item, "end"], [*doc, None], []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                length = next(n for n in range(len(item)) if item[i + n] != doc[j + n])
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["marked"] * length, [None] * length
        tiles.append(best)


@settings(deadline=None, max_examples=300)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(item, doc, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
    assert greedy_string_tiling(*hashed, min_match) == reference_tiles(
        item, doc, min_match
    )


@pytest.mark.parametrize("large", [False, True])
def test_flags_reordered_passages_but_not_clean_texts(spark, monkeypatch, large):
    rng = Random(5)
    first_words = words(rng, 40)
    second_words = words(rng, 20)
    item = " ".join(first_words)
    items = [
        (2, item),
        (1, item),
        (None, " ".join(second_words)),
        (3, None),
        (4, "too short"),
        (5, ""),
    ]
    items += [(6, "la " * 12)]
    reordered_chunks = [" ".join(first_words[i : i + 5]) for i in range(35, -1, -5)]
    docs = [
        (1, f"{random_text(rng, 30)} {item} {random_text(rng, 30)}", [(1, 1.0)]),
        (2, " and so ".join(reordered_chunks), [(1, 1.0)]),
        (3, "“" + "”,\n“".join(first_words).upper(), [(1, 1.0)]),
        (4, " ".join(first_words[:20]), [(1, 0.5)]),
        (5, " ".join(first_words[:19] * 3), []),
        (6, " ".join(first_words[::-1]), []),
        (
            7,
            f"{random_text(rng, 80_000)} {' '.join(second_words)} {item}",
            [(None, 1.0), (1, 1.0)],
        ),
        # Seed matches cover the whole item, but each word can belong to only one tile.
        (8, "la " * 5, []),
        (9, "la " * 30_000, [(6, 1.0)]),
        (None, item, [(1, 1.0)]),
        (None, item, [(1, 1.0)]),
        (1, "too short", []),
        (10, None, []),
        (11, "", []),
    ]
    if large:
        monkeypatch.setattr(salted, "BROADCAST_BYTES", 0)
    results = find_leaks(
        with_conflicting_columns(
            create_partitioned_df(spark, [doc[:2] for doc in docs])
        ),
        with_conflicting_columns(create_partitioned_df(spark, items, BENCHMARK_SCHEMA)),
        block_bytes=200 if large else 10**6,
    ).collect()

    assert len(results) == len(docs)
    assert_columns_preserved(results, replaced=["leaks"])
    expected = {text: leaks for _, text, leaks in docs}
    for row in results:
        assert [leak[:2] for leak in row.leaks] == expected[row.text]
        assert row.contaminated == bool(row.leaks)
        assert row.coverage == max((leak.coverage for leak in row.leaks), default=0)
    assert [(0, 30, 40)] in (row.leaks[0].tiles for row in results if row.leaks)


def test_empty_inputs_return_no_leaks(spark):
    rows = [(1, "one two three four")]
    assert (
        find_leaks(
            create_partitioned_df(spark, []),
            create_partitioned_df(spark, rows, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        not find_leaks(
            create_partitioned_df(spark, rows),
            create_partitioned_df(spark, [], BENCHMARK_SCHEMA),
        )
        .first()
        .contaminated
    )
