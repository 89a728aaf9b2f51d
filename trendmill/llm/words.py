"""Tokenize batches of texts into words and word n-grams, as flat arrays of 64-bit hashes."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd integer closest to 2**64 divided by the golden ratio. Its multiples are evenly spread.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_byte_table(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables of the bytes that count as part of a word. Both include all non-ASCII characters.
NOT_SPACE = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")


class RaggedArray(NamedTuple):
    """One list of values per text: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray, field: str | None = None) -> RaggedArray:
        """Convert lists of numbers, or one field of lists of structs. Null lists become empty."""
        values = lists.flatten().field(field) if field else lists.flatten()
        return cls(
            values.to_numpy(),
            bounds_from_sizes(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def of(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], bounds_from_sizes(mask)[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        """Convert to Arrow lists of signed integers, since Spark has no unsigned types."""
        signed = self.values.view(f"i{self.values.itemsize}")
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), signed)


class TokenizedText(NamedTuple):
    """Each word's hash and its start and end offsets in ``data``, the concatenated text bytes."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: bytes


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def find_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the first index of each value in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join the texts with a newline around each, and return the bytes and the newline offsets."""
    encoded = texts.fill_null("").cast(pa.large_binary())
    sizes = pc.binary_length(encoded).to_numpy() + 1
    return b"\n".join([b"", *encoded.to_pylist(), b""]), bounds_from_sizes(sizes)


def split_words(texts: pa.Array, alphabet: bytes = NOT_SPACE) -> TokenizedText:
    """Tokenize texts into maximal runs of ``alphabet`` bytes and hash them, ignoring ASCII case."""
    data, offsets = concat_texts(texts)
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    hashes = _hash_slices(data.lower(), starts, ends - starts)
    return TokenizedText(
        RaggedArray(hashes, np.searchsorted(starts, offsets)),
        starts,
        ends,
        offsets + 1,
        data,
    )


def _hash_slices(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash variable-length slices by summing the hashes of their eight-byte chunks."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, sizes)
    long_indices = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        starts[slice_indices] + tail_offsets, sizes[slice_indices] - tail_offsets
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, bounds_from_sizes(tail_counts)[:-1]
    )
    return hashes


def ngrams(tokens: RaggedArray, n: int) -> RaggedArray:
    """Return the hashes of each text's token n-grams, in order."""
    num_windows = max(len(tokens.values) - n + 1, 0)
    hashes = tokens.values[:num_windows]
    for offset in range(1, n):
        hashes = hashes * GOLDEN_GAMMA + tokens.values[offset : offset + num_windows]
    sizes = np.maximum(tokens.sizes - n + 1, 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(tokens.bounds[:-1], sizes)]),
        bounds_from_sizes(sizes),
    )
