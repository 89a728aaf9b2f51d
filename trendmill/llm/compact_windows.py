"""MinHash signatures for all sliding windows of a text, without hashing each window separately.

A *window* is any ``min_words`` consecutive words, treated as a set of shingles. In the Cartesian
tree of a text's shingle hashes, each node is the minimum of a range, and therefore the MinHash of
every window in that range that contains it. One such compact window represents many windows (Peng,
Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trendmill.llm.words import (
    RaggedArray,
    bounds_from_sizes,
    find_sorted,
    mix64,
    concat_ranges,
    run_start_mask,
    unique_counts,
)

# Multiplicative hash constant for 32-bit positions. It is odd, so the hash is invertible.
HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class PassageDedupConfig:
    """Duplicate-passage criteria and LSH parameters for the near-duplicate search.

    A window with Jaccard similarity ``s`` becomes a candidate with probability
    ``1 - (1 - s**band_hashes)**bands``, which is 0.95 at the threshold with the defaults. Longer
    passages span several windows, so their recall is higher.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 3
    band_hashes: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a window."""
        return self.min_words - self.shingle_words + 1


def compact_windows(
    hashes: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's Cartesian tree nodes that span at least one window, in text order.

    The result is the arrays ``left``, ``centre`` and ``right`` of indices into the 32-bit
    ``hashes``; a node's range is ``left:right``. All trees are built together, level by level. Ties
    are broken by hashed position, which keeps the tree of a repetitive text shallow.
    """
    tie_breakers = concat_ranges(0, hashes.sizes).astype(np.uint32) * np.uint32(
        HASH_MULTIPLIER
    )
    keys = np.append(
        hashes.values.astype(np.uint64) << np.uint64(32) | tie_breakers, np.uint64(0)
    )
    inverse_multiplier = np.uint32(pow(HASH_MULTIPLIER, -1, 2**32))
    text_offsets = hashes.bounds[:-1]
    spans = np.stack([text_offsets, hashes.bounds[1:]], axis=1)
    nodes = [np.zeros((3, 0), np.int64)]
    while (fits_window := spans[:, 1] - spans[:, 0] >= width).any():
        spans = spans[fits_window]
        text_offsets = text_offsets[fits_window]
        minima = np.minimum.reduceat(keys, spans.ravel())[::2]
        (left, right), centre = (
            spans.T,
            text_offsets + minima.astype(np.uint32) * inverse_multiplier,
        )
        nodes.append(np.stack([left, centre, right]))
        spans = np.stack([left, centre, centre + 1, right], axis=1).reshape(-1, 2)
        text_offsets = np.repeat(text_offsets, 2)
    nodes = np.concatenate(nodes, axis=1)
    return tuple(nodes[:, np.argsort(nodes[1])])


def band_intervals(
    shingles: RaggedArray, rule: PassageDedupConfig, band: int
) -> tuple[np.ndarray, ...]:
    """Intersect the compact windows of an LSH band's hash functions into intervals.

    Returns each interval's signature, its anchor (the position of its first MinHash), and the start
    positions of its first and last window. Each window of a text belongs to exactly one interval.
    """
    trees = []
    for seed in mix64(
        np.arange(rule.band_hashes, dtype=np.uint64) + band * rule.band_hashes + 1
    ):
        hashes = (shingles.values * (seed | np.uint64(1))) >> np.uint64(32)
        left, centre, right = compact_windows(
            RaggedArray(hashes, shingles.bounds), rule.width
        )
        first_starts = np.maximum(left, centre - rule.width + 1)
        trees.append((first_starts, centre, np.minimum(centre, right - rule.width)))
    first_starts, _ = unique_counts(np.concatenate([tree[0] for tree in trees]))
    last_starts, _ = unique_counts(np.concatenate([tree[2] for tree in trees]))
    centres = [
        centre[np.searchsorted(tree_starts, first_starts, "right") - 1]
        for tree_starts, centre, _ in trees
    ]
    signatures = np.full(len(first_starts), band, np.uint64)
    for centre in centres:
        signatures = mix64(signatures + shingles.values[centre])
    return signatures, centres[0], first_starts, last_starts


def similar_windows(
    query: np.ndarray, candidate: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether the row-wise Jaccard similarity of two matrices is at least ``threshold``."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        sorted_rows = np.sort(rows, axis=1)
        return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)

    union_sizes = count_distinct(np.hstack([query, candidate]))
    return (
        count_distinct(query) + count_distinct(candidate) - union_sizes
    ) / union_sizes >= threshold


def equal_window_starts(
    query: np.ndarray, candidate: np.ndarray, width: int
) -> np.ndarray:
    """Return the start positions of the windows where two equal-length texts match exactly."""
    return np.flatnonzero(_window_sums(query == candidate, width) == width)


def mark_similar_windows(
    query: np.ndarray,
    candidate: np.ndarray,
    marked: np.ndarray,
    rule: PassageDedupConfig,
) -> list[tuple[int, int]]:
    """Mark the words of each ``query`` window that is similar to the aligned ``candidate`` window.

    Updates ``marked`` in place. A window is marked from its first to its last shared shingle, and
    skipped if it is already fully marked. Returns the word ranges covered by this comparison.
    """
    length = min(len(query), len(candidate))
    query = query[:length]
    candidate = candidate[:length]
    marked = marked[: length + rule.shingle_words - 1]
    if length < rule.width or marked.all():
        return []
    if np.array_equal(query, candidate):
        marked[:] = True
        return [(0, len(marked))]
    candidate_set, _ = unique_counts(candidate)
    is_shared = find_sorted(candidate_set, query) >= 0
    num_duplicates = length - len(unique_counts(query)[0])
    # A window's set size is at least its width minus the number of duplicates in the whole range.
    min_query_size = rule.width - num_duplicates
    min_candidate_size = rule.width - length + len(candidate_set)
    min_overlap = (
        rule.threshold
        * max(
            min_query_size, (min_query_size + min_candidate_size) / (1 + rule.threshold)
        )
        - 1e-9
    )
    has_min_overlap = _window_sums(is_shared, rule.width) >= min_overlap
    starts = np.flatnonzero(
        has_min_overlap & (_window_sums(marked, rule.min_words) < rule.min_words)
    )
    if not len(starts):
        return []
    # Enough positional matches guarantee similarity, so only the rest need an exact Jaccard check.
    match_counts = _window_sums(query == candidate, rule.width)[starts]
    is_similar = (match_counts - num_duplicates) / (
        2 * rule.width - match_counts
    ) >= rule.threshold
    if not is_similar.all():
        windows = starts[~is_similar, None] + np.arange(rule.width)
        is_similar[~is_similar] = similar_windows(
            query[windows], candidate[windows], rule.threshold
        )
    starts = starts[is_similar]
    shared_positions = np.flatnonzero(is_shared)
    first_shared = shared_positions[np.searchsorted(shared_positions, starts)]
    last_shared = shared_positions[
        np.searchsorted(shared_positions, starts + rule.width) - 1
    ]
    covered = coverage(first_shared, last_shared + rule.shingle_words, len(marked)) > 0
    marked |= covered
    return find_true_runs(covered)


def aligned_overlaps(
    matches: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    has_duplicates: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's shared-shingle mask and an upper bound on overlap per aligned window.

    ``matches`` holds the position of each of the text's shingles in each candidate, or -1, and
    ``offsets`` holds each candidate's start position in the text. If a candidate has duplicate
    shingles, a match may also occur elsewhere in it, so its matches are treated as aligned.
    """
    positions = np.arange(matches.shape[1])
    num_windows = matches.shape[1] - width + 1
    starts = np.maximum(offsets, 0)[:, None]
    ends = np.minimum(offsets + lengths, len(positions))[:, None]
    match_positions = np.where(
        has_duplicates[:, None], positions, matches + offsets[:, None]
    )
    low = np.minimum(positions, match_positions)
    high = np.maximum(positions, match_positions)
    is_shared = (matches >= 0) & (low >= starts) & (high < ends)
    first_starts = np.maximum(high - width + 1, starts)
    last_starts = np.minimum(low, ends - width)
    in_window = is_shared & (first_starts <= last_starts)
    row_offsets = num_windows * np.arange(len(matches))[:, None]
    ranges = (row_offsets + first_starts)[in_window], (row_offsets + last_starts + 1)[
        in_window
    ]
    return is_shared, coverage(*ranges, num_windows * len(matches)).reshape(
        -1, num_windows
    )


def can_add_marks(
    is_shared: np.ndarray,
    marked: np.ndarray,
    min_overlap: np.ndarray,
    rule: PassageDedupConfig,
) -> np.ndarray:
    """Check whether each window has ``min_overlap`` shared shingles that span an unmarked word.

    Only these windows can mark new words. ``is_shared`` may be 2-D, with one row per candidate.
    """
    length = is_shared.shape[-1]
    positions = np.arange(length)
    num_windows = length - rule.width + 1
    first_shared = np.minimum.accumulate(
        np.where(is_shared, positions, length)[..., ::-1], -1
    )[..., ::-1]
    last_shared = np.maximum.accumulate(np.where(is_shared, positions, -1), -1)[
        ..., rule.width - 1 :
    ]
    unmarked_cumsum = bounds_from_sizes(~marked)
    spans_unmarked = (
        unmarked_cumsum[last_shared + rule.shingle_words]
        > unmarked_cumsum[first_shared[..., :num_windows]]
    )
    shared_cumsum = np.cumsum(is_shared, -1)
    overlap = (
        shared_cumsum[..., rule.width - 1 :]
        - shared_cumsum[..., :num_windows]
        + is_shared[..., :num_windows]
    )
    return spans_unmarked & (overlap >= min_overlap - 1e-9)


def max_partner_sizes(
    shingles: np.ndarray,
    is_known: np.ndarray,
    marked: np.ndarray,
    rule: PassageDedupConfig,
) -> np.ndarray:
    """Return, per window, the largest candidate set size that could mark new words, or 0 if none.

    Only shingles flagged in ``is_known`` can be shared. The input may be concatenated texts.
    """
    set_sizes, known_counts = _distinct_counts(
        shingles, rule.width, slice(None), is_known
    )
    is_eligible = can_add_marks(is_known, marked, 1, rule) & (
        known_counts >= rule.threshold * set_sizes - 1e-9
    )
    return np.where(
        is_eligible, known_counts / rule.threshold + known_counts - set_sizes + 1e-6, 0
    ).astype(np.int64)


def count_distinct_shingles(shingles: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct shingles in each window."""
    return _distinct_counts(shingles, width, slice(None))[0]


def coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open ranges that cover each of ``size`` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each run of True values."""
    padded = np.concatenate(([False], mask, [False]))
    edges = np.flatnonzero(padded[1:] != padded[:-1]).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))


def _distinct_counts(shingles: np.ndarray, width: int, *subsets) -> list[np.ndarray]:
    """For each subset of positions, count per window the shingles that first occur in the subset."""
    order = np.argsort(shingles, kind="stable")
    ends = np.arange(len(shingles)) + 1
    duplicate_indices = np.flatnonzero(~run_start_mask(shingles[order]))
    first_starts = np.maximum(ends - width, 0)
    first_starts[order[duplicate_indices]] = np.maximum(
        first_starts[order[duplicate_indices]], order[duplicate_indices - 1] + 1
    )
    num_windows = max(len(shingles) - width + 1, 0)
    return [
        coverage(first_starts[subset], ends[subset], len(shingles))[:num_windows]
        for subset in subsets
    ]


def _window_sums(mask: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = bounds_from_sizes(mask)
    return prefix_sums[width:] - prefix_sums[:-width]
