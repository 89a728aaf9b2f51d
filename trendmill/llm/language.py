"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a text or a language by descending frequency.
Each text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm.kernels import with_kernel_columns, sanitize_text, count_keys
from trendmill.llm.words import (
    RaggedArray,
    bounds_from_sizes,
    find_sorted,
    concat_texts,
    concat_ranges,
    run_start_mask,
    unique_counts,
)
from trendmill.runtime import UsageError

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SPACE_CODE_POINT = ord(" ")
# Salt buckets per language for ranking. Only each bucket's top n-grams are collected to the driver.
RANKING_SALT_BUCKETS = 16
# An n-gram's 32-bit hash is packed into a 64-bit key with its count or its language id.
NGRAM_HASH_BITS = 32
NGRAM_HASH_MASK = 2**NGRAM_HASH_BITS - 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashes of each language's most frequent n-grams, in rank order and limited to ``size``."""

    ranked_grams: dict[str, np.ndarray]
    size: int


def train_profiles(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    size: int = 2000,
    max_languages: int = 500,
) -> LanguageProfiles:
    """Train language profiles on all documents with a non-null language, including duplicate rows.

    Frequency ties are broken by n-gram hash. A language whose texts contain no letters gets no
    profile. Profiles are sent to every task, so exceeding ``max_languages`` raises `UsageError`.
    """
    labelled_docs = docs.select(
        sanitize_text(text), F.col(language).cast("string").alias("language")
    )
    labelled_docs = labelled_docs.where("language IS NOT NULL")
    languages = sorted(
        row[0]
        for row in labelled_docs.select("language").distinct().head(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise UsageError(f"{language} holds more than {max_languages} languages")

    def kernel(batch: pa.RecordBatch) -> tuple:
        lang_ids = pc.index_in(
            batch["language"], pa.array(languages, batch["language"].type)
        )
        order = pc.sort_indices(lang_ids)
        distinct_ids, sizes = unique_counts(lang_ids.to_numpy())
        grams, counts = _count_ngrams(
            batch["text"].take(order), bounds_from_sizes(sizes)
        )
        return (
            np.repeat(distinct_ids.astype(np.int64) << NGRAM_HASH_BITS, grams.sizes)
            | grams.values,
            counts,
        )

    counts = count_keys(labelled_docs, kernel).selectExpr(
        f"shiftright(key, {NGRAM_HASH_BITS}) AS language",
        f"key & {NGRAM_HASH_MASK} AS gram",
        "total",
    )
    window_spec = f"PARTITION BY language, pmod(hash(gram), {RANKING_SALT_BUCKETS}) ORDER BY total DESC, gram"
    top_grams = counts.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS place"
    ).where(f"place <= {size}")
    table = top_grams.toArrow().sort_by(
        [("total", "descending"), ("gram", "ascending")]
    )
    lang_ids = table["language"].to_numpy()
    grams = table["gram"].to_numpy()
    profiles = {
        languages[lang_id]: grams[lang_ids == lang_id][:size]
        for lang_id in np.unique(lang_ids)
    }
    return LanguageProfiles(profiles, size)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    text_grams: int = 400,
) -> DataFrame:
    """Add the closest language as ``lang_pred``, with a ``score`` from 0 to 1.

    N-grams are counted over the whole text, and the top ``text_grams`` are compared. The score is 1
    if all have the same rank in the language profile, and 0 if the profile contains none of them.
    Ties are broken by language name. If a text is null or has no letters, or if there are no
    profiles, the result is ``und`` with score 0.
    """
    languages = np.array([*profiles.ranked_grams, UNDETERMINED], object)

    def kernel(texts: pa.Array) -> tuple:
        text_profiles = build_text_profiles(texts, text_grams)
        scores = np.zeros((len(languages), len(texts)))
        max_distance = text_profiles.sizes * profiles.size
        scores[:-1] = (
            max_distance - out_of_place_distance(text_profiles, profiles)
        ) / np.maximum(max_distance, 1)
        return languages[
            np.where(text_profiles.sizes, scores.argmax(axis=0), -1)
        ], scores.max(axis=0)

    return with_kernel_columns(docs, text, kernel, "lang_pred string, score double")


def build_text_profiles(texts: pa.Array, size: int) -> RaggedArray:
    """Return the hashes of each text's ``size`` most frequent n-grams, in rank order."""
    grams, counts = _count_ngrams(texts, np.arange(len(texts) + 1))
    sort_keys = -counts << NGRAM_HASH_BITS | grams.values
    _sort_lists_in_place(RaggedArray(sort_keys, grams.bounds))
    sizes = np.minimum(grams.sizes, size)
    return RaggedArray(
        sort_keys[concat_ranges(grams.bounds[:-1], sizes)] & NGRAM_HASH_MASK,
        bounds_from_sizes(sizes),
    )


def out_of_place_distance(
    text_profiles: RaggedArray, profiles: LanguageProfiles
) -> np.ndarray:
    """Sum the rank differences per language and text. A missing n-gram costs the profile size."""
    encoded = pc.dictionary_encode(text_profiles.values)
    grams, dictionary_ids = np.unique(encoded.dictionary, return_index=True)
    gram_ids = encoded.indices.to_numpy().astype(np.intp)
    text_ranks = concat_ranges(0, text_profiles.sizes)
    non_empty = np.flatnonzero(text_profiles.sizes)
    distances = np.zeros((len(profiles.ranked_grams), len(text_profiles.sizes)))
    for lang_distances, lang_grams in zip(
        distances, profiles.ranked_grams.values(), strict=True
    ):
        positions = find_sorted(grams, lang_grams)
        lang_ranks = np.full(len(grams), -profiles.size)
        lang_ranks[dictionary_ids[positions[positions >= 0]]] = np.flatnonzero(
            positions >= 0
        )
        costs = np.minimum(np.abs(lang_ranks[gram_ids] - text_ranks), profiles.size)
        lang_distances[non_empty] = np.add.reduceat(
            costs, text_profiles.bounds[non_empty]
        )
    return distances


def _count_ngrams(
    texts: pa.Array, group_bounds: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct n-gram hashes and counts of each text group in ``group_bounds``."""
    lowered = pc.utf8_lower(texts)
    hashes, pad_counts = _hash_ngrams(_letter_code_points(lowered))
    starts = bounds_from_sizes(pc.utf8_length(lowered).to_numpy() + 1)[group_bounds]
    grams, counts = _count_values_per_list(
        RaggedArray(hashes[: starts[-1]].ravel(), starts * MAX_NGRAM_LENGTH)
    )
    # Subtracting padding from the count of zeros is far cheaper than filtering it before the sort.
    # Zero is first in every list, because the space before each text always produces padding.
    counts[grams.bounds[:-1]] -= np.add.reduceat(pad_counts, starts, dtype=np.int64)[
        :-1
    ]
    del hashes, pad_counts
    is_present = counts > 0
    return grams.where(is_present), counts[is_present]


def _letter_code_points(texts: pa.Array) -> np.ndarray:
    """Return the code points of the concatenated texts, with non-letters replaced by spaces."""
    code_points = np.frombuffer(
        concat_texts(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    lookup_table = np.arange(code_points.max() + 1, dtype="<u4")
    lookup_table[~np.char.isalpha(lookup_table.view("<U1"))] = SPACE_CODE_POINT
    return lookup_table.take(code_points)


def _hash_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams that start at each character, including the spaces around words.

    Returns a matrix with one row per character and one column per n-gram length, zero-padded where
    there is no valid n-gram, and the number of padding entries in each row.
    """
    is_letter = code_points != SPACE_CODE_POINT
    hash_matrix = np.zeros((len(code_points), MAX_NGRAM_LENGTH), np.uint32)
    pad_counts = np.full(len(code_points), MAX_NGRAM_LENGTH, np.int8) - is_letter
    np.multiply(code_points, is_letter, out=hash_matrix[:, 0])
    hashes = code_points.copy()
    is_valid = is_letter[:-1] | is_letter[1:]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = hashes[:-1]
        hashes *= np.uint32(0x9E3779B1)
        hashes += code_points[offset:]
        np.multiply(hashes, is_valid, out=hash_matrix[:-offset, offset])
        pad_counts[:-offset] -= is_valid
        # Only an n-gram that ends in a letter can be extended.
        is_valid = is_valid[:-1] & is_letter[offset:-1]
    return hash_matrix, pad_counts


def _sort_lists_in_place(lists: RaggedArray) -> None:
    """Sort each list in place. A single global sort would need keys twice as wide."""
    for start, stop in pairwise(lists.bounds.tolist()):
        lists.values[start:stop].sort()


def _count_values_per_list(lists: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Sort each list in place and return its distinct values and their counts."""
    _sort_lists_in_place(lists)
    is_run_start = np.append(run_start_mask(lists.values), True)
    is_run_start[lists.bounds] = True
    run_bounds = np.flatnonzero(is_run_start)
    return RaggedArray(
        lists.values[run_bounds[:-1]], np.searchsorted(run_bounds, lists.bounds)
    ), np.diff(run_bounds)
