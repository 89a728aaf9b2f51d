"""License detection using an exact set-containment join of text blocks with notice templates.

Words are ordered by ascending corpus frequency. A block can match a template only if it contains a
word from the template's prefix in that order, has enough words in total, and has enough remaining
after the first shared word (the prefix, length and positional filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Candidates that pass are verified exactly.
The templates are sent to every task, so no text is shuffled.

Blocks are sliding windows of words with 50% overlap, at least twice as long as the template. A
notice therefore falls within one block regardless of line breaks, while words scattered across a
long paragraph do not produce a match.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendmill.llm.kernels import with_kernel_columns, sanitize_text, count_keys
from trendmill.llm.license_notices import PHRASES, TEMPLATES
from trendmill.llm.words import (
    ALPHANUMERIC,
    RaggedArray,
    find_sorted,
    split_words,
    unique_counts,
)
from trendmill.runtime import UsageError

MIN_STRIDE = 16
RESULT_SCHEMA = """
    n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,
    score double,
    matches array<struct<
        start_word: long, end_word: long, template: int, label: string, containment: double>>
"""


class Match(NamedTuple):
    start_word: int
    end_word: int
    template: int
    label: str
    containment: float


class Template(NamedTuple):
    """A notice encoded as sorted word frequency ranks. ``needs`` is the minimum overlap to match."""

    number: int
    label: str
    ranks: np.ndarray
    needs: int


def scan_licenses(
    docs: DataFrame,
    *,
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find exact phrases, and blocks with at least ``threshold`` of a template's distinct words.

    Words are runs of letters, digits and non-ASCII characters, indexed from 0. Adds these columns:

    - ``n_words``;
    - ``n_base``, the number of phrase occurrences, ``first_word`` and ``last_word``, the start
      positions of the first and last occurrence (null if none), and their ``base_labels``;
    - ``matches``, every (block, template) pair that meets the threshold;
    - ``labels``, the phrase and match labels, sorted and comma-separated. A template adds no label
      if the same block matches a longer template that contains it, as CC BY-NC contains CC BY;
    - ``score``: 1 if a phrase occurs, otherwise the highest containment of any match, or 0.

    Texts are never truncated. A null text is treated as empty: it has no words and empty labels.
    """
    if not 0 < threshold <= 1:
        raise UsageError("The threshold must be above 0 and at most 1")
    template_words = _words([notice for _, notice in templates])
    phrase_words = _words(list(phrases))
    if not (template_words.sizes.all() and phrase_words.sizes.all()):
        raise UsageError("Every template and phrase needs at least one word")
    vocabulary = np.unique(template_words.values)
    frequencies = _count_word_frequencies(docs.select(sanitize_text(text)), vocabulary)
    labels = [label for label, _ in templates]
    index = TemplateIndex(labels, template_words, vocabulary, frequencies, threshold)

    def kernel(texts: pa.Array) -> list:
        words = split_words(texts, ALPHANUMERIC).hashes
        phrase_hits = defaultdict(list)
        matches = defaultdict(list)
        for phrase_id, label in enumerate(phrases.values()):
            for text_id, start in _find_phrase_occurrences(
                words, phrase_words.of(phrase_id)
            ):
                phrase_hits[text_id].append((start, label))
        for text_id, match in index.join(words):
            matches[text_id].append(match)
        summaries = [
            _summarize_matches(phrase_hits[i], sorted(matches[i]), index)
            for i in range(len(texts))
        ]
        return [words.sizes, *zip(*summaries, strict=True)]

    return with_kernel_columns(docs, text, kernel, RESULT_SCHEMA)


class TemplateIndex:
    """Index of templates encoded by corpus word frequency rank and grouped by block stride."""

    def __init__(
        self,
        labels: Sequence[str],
        template_words: RaggedArray,
        vocabulary: np.ndarray,
        frequencies: np.ndarray,
        threshold: float,
    ):
        self.vocabulary = vocabulary
        self.word_ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        self.by_stride = defaultdict(list)
        for template_id, label in enumerate(labels):
            words = template_words.of(template_id)
            ranks = np.unique(self.word_ranks[find_sorted(vocabulary, words)])
            min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
            stride = max(MIN_STRIDE, 1 << (len(words) - 1).bit_length())
            self.by_stride[stride].append(
                Template(template_id, label, ranks, min_overlap)
            )
        self.longer_forms = {
            shorter.number: [
                longer.number
                for longer in group
                if len(longer.ranks) > len(shorter.ranks)
                and np.isin(shorter.ranks, longer.ranks).all()
            ]
            for group in self.by_stride.values()
            for shorter in group
        }

    def join(self, words: RaggedArray) -> Iterator[tuple[int, Match]]:
        """Yield ``(text index, match)`` for every match, ignoring out-of-vocabulary words."""
        vocab_ids = find_sorted(self.vocabulary, words.values)
        in_vocab = np.flatnonzero(vocab_ids >= 0)
        ranks = self.word_ranks[vocab_ids[in_vocab]]
        text_ids = words.owners[in_vocab]
        lengths = words.sizes
        positions = in_vocab - words.bounds[text_ids]
        for stride, templates in self.by_stride.items():
            block_counts = np.maximum(-(-lengths // stride) - 1, 1)
            block_offsets = np.cumsum(block_counts) - block_counts
            block_ids = [
                block_offsets[text_ids]
                + np.clip(positions // stride - lag, 0, block_counts[text_ids] - 1)
                for lag in (0, 1)
            ]
            distinct_keys, _ = unique_counts(
                np.concatenate([ids << 32 | ranks for ids in block_ids])
            )
            bounds = np.searchsorted(
                distinct_keys, np.arange(block_counts.sum() + 1) << 32
            )
            blocks = RaggedArray(distinct_keys & 0xFFFFFFFF, bounds)
            for block_id, template, overlap in self._similar(blocks, templates):
                text_id = int(np.searchsorted(block_offsets, block_id, "right")) - 1
                start = int(block_id - block_offsets[text_id]) * stride
                end = min(start + 2 * stride, int(lengths[text_id]))
                containment = overlap / len(template.ranks)
                yield text_id, Match(
                    start, end, template.number, template.label, containment
                )

    def _similar(
        self, blocks: RaggedArray, templates: Sequence[Template]
    ) -> Iterator[tuple]:
        prefixes = [
            template.ranks[: len(template.ranks) - template.needs + 1]
            for template in templates
        ]
        is_prefix_word = np.zeros(len(self.vocabulary), bool)
        is_prefix_word[np.concatenate(prefixes)] = True
        probes = np.flatnonzero(is_prefix_word[blocks.values])
        for template, prefix in zip(templates, prefixes, strict=True):
            hits = probes[find_sorted(prefix, blocks.values[probes]) >= 0]
            hit_blocks = np.searchsorted(blocks.bounds, hits, "right") - 1
            candidates, first_hits = np.unique(hit_blocks, return_index=True)
            ends = blocks.bounds[candidates + 1]
            passes_length_filter = ends - blocks.bounds[candidates] >= template.needs
            passes_positional_filter = ends - hits[first_hits] >= template.needs
            for block_id in candidates[passes_length_filter & passes_positional_filter]:
                overlap = np.count_nonzero(
                    find_sorted(template.ranks, blocks.of(block_id)) >= 0
                )
                if overlap >= template.needs:
                    yield block_id, template, int(overlap)


def _words(texts: Sequence[str]) -> RaggedArray:
    return split_words(pa.array(texts, pa.string()), ALPHANUMERIC).hashes


def _count_word_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Count the occurrences of each vocabulary word across all texts."""

    def kernel(batch: pa.RecordBatch) -> tuple:
        vocab_ids = find_sorted(
            vocabulary, split_words(batch["text"], ALPHANUMERIC).hashes.values
        )
        return unique_counts(vocab_ids[vocab_ids >= 0])

    counts = count_keys(texts, kernel).toArrow()
    return np.bincount(
        counts["key"].to_numpy(), counts["total"].to_numpy(), len(vocabulary)
    )


def _find_phrase_occurrences(
    words: RaggedArray, phrase: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return ``(text index, start position)`` for every exact occurrence of the phrase."""
    starts = np.flatnonzero(words.values == phrase[0])
    text_ids = np.searchsorted(words.bounds, starts, "right") - 1
    in_bounds = starts + len(phrase) <= words.bounds[text_ids + 1]
    starts = starts[in_bounds]
    text_ids = text_ids[in_bounds]
    is_match = (words.values[starts[:, None] + np.arange(len(phrase))] == phrase).all(
        axis=1
    )
    return zip(
        text_ids[is_match].tolist(),
        (starts - words.bounds[text_ids])[is_match].tolist(),
        strict=True,
    )


def _summarize_matches(
    phrase_hits: list[tuple[int, str]], matches: list[Match], index: TemplateIndex
) -> tuple:
    starts = [start for start, _ in phrase_hits]
    base_labels = {label for _, label in phrase_hits}
    match_keys = {(match.start_word, match.template) for match in matches}
    labels = base_labels | {
        match.label
        for match in matches
        if match_keys.isdisjoint(
            (match.start_word, longer_id)
            for longer_id in index.longer_forms[match.template]
        )
    }
    return (
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(labels)),
        (
            1.0
            if phrase_hits
            else max((match.containment for match in matches), default=0.0)
        ),
        matches,
    )
