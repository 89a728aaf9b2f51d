"""Benchmark decontamination by greedy string tiling (Wise, 1993).

A document is a candidate for a test item if they share a seed, an n-gram of ``min_match`` words. If
the seeds could cover enough of the item, the longest common runs are greedily marked as
non-overlapping tiles. Tiles may appear in any order, so a passage is detected even if its sentences
were reordered or interleaved with other text. Case and punctuation are ignored.

Seeds are matched with a map-side join in the tasks that scan the corpus, so this step does not
shuffle any text.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm.groups import join_lookup, content_digest, stored
from trendmill.llm.kernels import (
    with_kernel_columns,
    sanitize_text,
    passthrough_columns,
)
from trendmill.llm.words import (
    ALPHANUMERIC,
    GOLDEN_GAMMA,
    RaggedArray,
    bounds_from_sizes,
    find_sorted,
    ngrams,
    concat_ranges,
    run_start_mask,
    split_words,
)
from trendmill.runtime import UsageError

# Non-ASCII spaces and punctuation from the Latin-1, General Punctuation and CJK Symbols blocks.
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
SEED_FILTER_SIZE = 2**22
LEAKS_SCHEMA = """
    leaks array<struct<
        item_id: long,
        coverage: double,
        tiles: array<struct<item_word: int, doc_word: int, length: int>>>>
"""


class Tile(NamedTuple):
    item_word: int
    doc_word: int
    length: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_match: int = 4,
    min_coverage: float = 0.5,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Flag documents that contain at least ``min_coverage`` of the words of a test item.

    Adds three columns: ``leaks`` lists each matched item with its coverage and tiles, ``coverage``
    is the maximum coverage (0 without a match), and ``contaminated`` is true if any item matched.
    Texts are never truncated.

    The benchmark is processed in blocks of about ``block_bytes``, with one corpus scan per block,
    so it can be of any size. Documents and items that are null or have fewer than ``min_match``
    words never match. Items are deduplicated by text, keeping the smallest ID.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise UsageError(
            "A match needs a word, and the coverage must be above 0 and at most 1"
        )
    items = benchmark.select(
        F.col(item_id).cast("long").alias("item_id"), sanitize_text(item_text)
    )
    items = stored(
        items.groupBy("text").agg(F.min("item_id").alias("item_id")), "items"
    )
    total_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 8), 1)").first()[
        0
    ]
    num_blocks = math.ceil(total_bytes / block_bytes)
    texts_df = docs.select(
        sanitize_text(text), content_digest(F.col(text)).alias("digest")
    )

    def find_block_leaks(block_id: int) -> DataFrame:
        block_items = items.where(
            f"pmod(xxhash64(text), {num_blocks}) = {block_id}"
        ).toArrow()
        index = SeedIndex(block_items, min_match, min_coverage)
        matches_df = with_kernel_columns(
            texts_df, "text", lambda batch: [index.leaks(batch)], LEAKS_SCHEMA
        )
        return stored(
            matches_df.select("digest", F.explode("leaks").alias("leak")), "leaks"
        )

    leaks_df = reduce(
        DataFrame.union, map(find_block_leaks, range(num_blocks))
    ).distinct()
    leaks_by_digest_df = leaks_df.groupBy("digest").agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )
    return join_lookup(
        docs,
        stored(leaks_by_digest_df, "leaks"),
        F.col(key),
        digest=content_digest(F.col(text)),
    ).select(
        *passthrough_columns(docs, ["contaminated", "coverage", "leaks"], within="row"),
        F.expr("leaks IS NOT NULL AS contaminated"),
        F.expr("coalesce(array_max(leaks.coverage), 0D) AS coverage"),
        F.expr("coalesce(leaks, array()) AS leaks"),
    )


class SeedIndex:
    """Inverted index from seeds to their word positions in a block of test items."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float):
        self.min_match = min_match
        self.min_coverage = min_coverage
        self.item_ids = items["item_id"].to_pylist()
        self.words = _words(items["text"].combine_chunks())
        self.lengths = self.words.sizes
        seeds = ngrams(self.words, min_match)
        order = np.argsort(seeds.values)
        group_starts = np.flatnonzero(run_start_mask(seeds.values[order]))
        self.seeds = seeds.values[order[group_starts]]
        seed_positions = concat_ranges(self.words.bounds[:-1], seeds.sizes)[order]
        self.places = RaggedArray(seed_positions, np.append(group_starts, len(order)))
        # Single-hash Bloom filter: one lookup avoids the binary search for nearly all corpus seeds.
        self.may_occur = np.zeros(SEED_FILTER_SIZE, bool)
        self.may_occur[_seed_filter_slots(self.seeds)] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the ID, coverage and tiles of the items matched in each text."""
        words = _words(texts)
        seeds = ngrams(words, self.min_match)
        seeds = seeds.where(self.may_occur[_seed_filter_slots(seeds.values)])
        seed_indices = find_sorted(self.seeds, seeds.values)
        shared_seeds = RaggedArray(seed_indices, seeds.bounds).where(seed_indices >= 0)
        matches = [[] for _ in range(len(texts))]
        for text_index in np.flatnonzero(shared_seeds.sizes):
            for item_index in self._candidates(np.unique(shared_seeds.of(text_index))):
                tiles = greedy_string_tiling(
                    self.words.of(item_index), words.of(text_index), self.min_match
                )
                coverage = sum(tile.length for tile in tiles) / self.lengths[item_index]
                if coverage >= self.min_coverage:
                    matches[text_index].append(
                        (self.item_ids[item_index], coverage, sorted(tiles))
                    )
        return matches

    def _candidates(self, seed_indices: np.ndarray) -> np.ndarray:
        """Return items whose seed coverage, an upper bound on tile coverage, meets the minimum."""
        bounds = self.places.bounds
        starts = self.places.values[
            concat_ranges(
                bounds[seed_indices], bounds[seed_indices + 1] - bounds[seed_indices]
            )
        ]
        starts.sort()
        new_word_counts = np.full(len(starts), self.min_match)
        np.minimum(starts[1:] - starts[:-1], self.min_match, out=new_word_counts[1:])
        items = np.searchsorted(self.words.bounds, starts, "right") - 1
        group_starts = np.flatnonzero(run_start_mask(items))
        seed_coverage = (
            np.add.reduceat(new_word_counts, group_starts)
            / self.lengths[items[group_starts]]
        )
        return items[group_starts][seed_coverage >= self.min_coverage]


class _RollingHashSequence:
    """A token sequence that computes Karp-Rabin hashes for its unmarked runs of any length."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), GOLDEN_GAMMA)), out=self.sums[1:]
        )
        self.inverses = np.cumprod(
            np.full(len(tokens), pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
        )

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        marked_cumsum = bounds_from_sizes(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return (
            starts,
            (self.sums[starts + length] - self.sums[starts]) * self.inverses[starts],
        )


def greedy_string_tiling(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest unmarked common run as a tile, breaking ties leftmost first."""
    pattern = _RollingHashSequence(item_tokens)
    text = _RollingHashSequence(doc_tokens)
    tiles = []
    max_length = min(len(item_tokens), len(doc_tokens))
    while (
        length := _longest_match_length(pattern, text, min_match, max_length)
    ) >= min_match:
        tiles += _mark_tiles(pattern, text, length)
        max_length = length - 1
    return tiles


def _longest_match_length(
    pattern: _RollingHashSequence, text: _RollingHashSequence, low: int, high: int
) -> int:
    """Binary search the match length to avoid enumerating all position pairs in repetitive text."""
    high = min(high, int(np.count_nonzero(~pattern.marked)))
    length = high
    while low <= high:
        if (
            find_sorted(np.sort(pattern.runs(length)[1]), text.runs(length)[1]) >= 0
        ).any():
            low = length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return high


def _mark_tiles(
    pattern: _RollingHashSequence, text: _RollingHashSequence, length: int
) -> Iterator[Tile]:
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.runs(
        length
    ), text.runs(length)
    starts_by_hash = defaultdict(deque)
    for i in np.flatnonzero(find_sorted(np.sort(pattern_hashes), text_hashes) >= 0):
        starts_by_hash[int(text_hashes[i])].append(int(text_starts[i]))
    for pattern_start, pattern_hash in zip(
        pattern_starts.tolist(), pattern_hashes.tolist(), strict=True
    ):
        pattern_span = slice(pattern_start, pattern_start + length)
        while (
            starts_by_hash.get(pattern_hash) and not pattern.marked[pattern_span].any()
        ):
            text_start = starts_by_hash[pattern_hash].popleft()
            text_span = slice(text_start, text_start + length)
            if not text.marked[text_span].any() and np.array_equal(
                pattern.tokens[pattern_span], text.tokens[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                yield Tile(pattern_start, text_start, length)


def _seed_filter_slots(seeds: np.ndarray) -> np.ndarray:
    return seeds.view(np.int64) & (SEED_FILTER_SIZE - 1)


def _words(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
    )
    return split_words(normalized, ALPHANUMERIC).hashes
