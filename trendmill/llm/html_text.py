"""Main text extraction from web pages, using a recurrent sequence labeller.

A page is represented as a sequence of leaf text blocks, each encoded from its tag path and hashed
words. A bidirectional LSTM labels every block as main text or boilerplate (Leonhardt, Anand and
Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).

No manual labelling is needed. Pages that mark up their article provide weak labels, and synthetic
pages add other layouts. Some or all landmarks are often masked during training, so the model also
learns to find the article from context on pages without semantic markup.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from itertools import chain, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm import lstm
from trendmill.llm.html_blocks import (
    NUM_FEATURES,
    featurize_blocks,
    landmark_labels,
    leaf_blocks,
    mask_landmark_features,
)
from trendmill.llm.html_layouts import SyntheticPage
from trendmill.llm.kernels import with_kernel_columns, sanitize_text
from trendmill.llm.words import RaggedArray, bounds_from_sizes

HIDDEN_SIZE = 24
NUM_SYNTHETIC_PAGES = 1200
PAGES_PER_BATCH = 24
EMBEDDING_BATCH_SIZE = 4096
# These limits apply only to the training sample; longer pages are still labelled at inference.
MAX_FIT_BYTES = 100_000
MAX_FIT_BLOCKS = 200


def train_labeller(
    pages: DataFrame, *, html: str = "html", max_fit_pages: int = 200, steps: int = 400
) -> lstm.BiLstm:
    """Train on up to ``max_fit_pages`` distinct pages, sampled by hash, plus synthetic pages.

    Sampled pages without article markup are skipped. If none remain, only synthetic pages are used.
    """
    short_pages = pages.select(sanitize_text(html)).where(
        f"octet_length(text) <= {MAX_FIT_BYTES}"
    )
    hashed_pages = short_pages.withColumn("hash", F.xxhash64("text"))
    sampled_hashes = (
        hashed_pages.select("hash").distinct().orderBy("hash").limit(max_fit_pages)
    )
    sample = hashed_pages.join(F.broadcast(sampled_hashes), "hash").distinct().collect()
    return fit_labeller([row.text for row in sorted(sample)], steps)


def fit_labeller(pages: Sequence[str], steps: int) -> lstm.BiLstm:
    """Fit the model deterministically: the same pages always produce the same weights."""
    examples = []
    words = {f"word{i}" for i in range(500)}
    for blocks in map(leaf_blocks, pages):
        labels = landmark_labels(blocks)
        if labels is not None and len(blocks) <= MAX_FIT_BLOCKS:
            examples.append((featurize_blocks(blocks), labels))
            words.update(word for block in blocks for word in block.text.split())
    rng = Random(0)
    vocabulary = sorted(word for word in words if len(word) <= 20)
    for _ in range(NUM_SYNTHETIC_PAGES):
        page = SyntheticPage(rng, vocabulary, unnamed=rng.choice([0, 0, 0.3, 0.6, 0.9]))
        blocks = leaf_blocks(page.html)
        labels = np.array([escape(block.text) in page.main_blocks for block in blocks])
        examples.append((featurize_blocks(blocks), labels))

    def sample_batch() -> tuple[RaggedArray, np.ndarray]:
        features, labels = zip(*rng.sample(examples, PAGES_PER_BATCH), strict=True)
        augmented = [
            mask_landmark_features(page) if i % 4 == 0 else page
            for i, page in enumerate(features)
        ]
        bounds = bounds_from_sizes([len(page) for page in augmented])
        return RaggedArray(np.vstack(augmented), bounds), np.concatenate(labels)

    initial_model = lstm.BiLstm.untrained(
        NUM_FEATURES, HIDDEN_SIZE, np.random.default_rng(0)
    )
    return lstm.train(initial_model, sample_batch, steps, rate=0.02)


def extract_main_text(
    pages: DataFrame, labeller: lstm.BiLstm, *, html: str = "html"
) -> DataFrame:
    """Add ``text``, the main text blocks joined by newlines, and its length ``n_chars``.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Pages are processed in full regardless of length, nesting depth or malformed markup. A page that
    is null, empty or has no main text yields an empty string. Identical pages yield identical text.
    """

    def extract_batch(batch: pa.Array) -> tuple:
        texts = predict_main_texts(batch.to_pylist(), labeller)
        return texts, [len(text) for text in texts]

    return with_kernel_columns(pages, html, extract_batch, "text string, n_chars long")


def predict_main_texts(pages: Sequence[str], labeller: lstm.BiLstm) -> list[str]:
    """Return the predicted main text of each page."""
    blocks_by_page = [leaf_blocks(page) for page in pages]
    all_blocks = list(chain.from_iterable(blocks_by_page))
    # Feature vectors are wide, so embed in batches to limit memory on pages with many blocks.
    batches = (
        all_blocks[i : i + EMBEDDING_BATCH_SIZE]
        for i in range(0, len(all_blocks) + 1, EMBEDDING_BATCH_SIZE)
    )
    embeddings = np.vstack(
        [labeller.embed(featurize_blocks(batch)) for batch in batches]
    )
    bounds = bounds_from_sizes([len(blocks) for blocks in blocks_by_page])
    is_main = RaggedArray(labeller.logits(RaggedArray(embeddings, bounds)) > 0, bounds)
    return [
        "\n".join(block.text for block in compress(blocks, is_main.of(page_idx)))
        for page_idx, blocks in enumerate(blocks_by_page)
    ]
