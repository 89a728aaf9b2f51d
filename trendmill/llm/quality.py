"""Text quality classifier: a support vector machine on naive Bayes features.

Each text is represented as the set of its hashed word and word-shape n-grams. Each binary feature
is scaled by the log-count ratio of the two classes (Wang and Manning, "Baselines and Bigrams",
2012), and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm.groups import stored
from trendmill.llm.kernels import with_kernel_columns, sanitize_text, count_keys
from trendmill.llm.words import (
    RaggedArray,
    TokenizedText,
    mix64,
    ngrams,
    run_start_mask,
    split_words,
    unique_counts,
)
from trendmill.operators.salted import bloom_filter_join

# Use separate hash ranges so the many word n-grams do not collide with the few shape n-grams.
HASH_BUCKETS = 2**17
NUM_FEATURES = 2 * HASH_BUCKETS
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 4, 8)
# A text exactly on the SVM margin scores 0.95 or 0.05.
SCORE_SLOPE = 3.0

# Word shapes map letters and digits to their character class and leave punctuation unchanged.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one log-count ratio and one weight per feature, regardless of data size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        features = extract_features(texts)
        row_ids = features.owners
        scaled = self.ratios[features.values]
        dot_products = np.bincount(
            row_ids, scaled * self.weights[features.values], len(texts)
        )
        return (
            dot_products / _l2_norm(np.bincount(row_ids, scaled**2, len(texts)))
            + self.bias
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_fit_rows: int = 10_000,
    cost: float = 0.5,
    smoothing: float = 20.0,
) -> QualityModel:
    """Train a quality model on the documents labelled 0 or 1 in ``labels``.

    The log-count ratios use all labelled documents. The hinge-loss model is fitted on at most
    ``max_fit_rows`` of them, sampled by a hash of their key.

    Labels with a null key or any other value are ignored. Multiple labels for one key are resolved
    by majority vote, and ties are dropped. With fewer than two classes, the model gives every text
    the same score: above 0.5 for class 1, below 0.5 for class 0, and 0.5 without labels.
    """
    votes = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("vote")
    )
    vote_shares = (
        votes.where("key IS NOT NULL AND vote IN (0, 1)")
        .groupBy("key")
        .agg(F.avg("vote").alias("share"))
    )
    majority_labels = vote_shares.where("share <> 0.5").selectExpr(
        "key", "int(share > 0.5) AS label"
    )
    majority_labels = stored(majority_labels, "quality-labels")
    texts = docs.select(F.col(key).alias("key"), sanitize_text(text))
    examples = stored(
        bloom_filter_join(texts, majority_labels, ["key"], "text"), "quality-examples"
    )

    class_sizes = dict(examples.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, sum(2.0 * class_label - 1 for class_label in class_sizes)
        )
    ratios = log_count_ratios(_feature_counts(examples), smoothing)
    rows, signs = _sample_training_data(examples, max_fit_rows)
    weights, bias = fit_hinge(rows, signs, ratios, cost)
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1 and a ``predicted`` column that is 1 when score >= 0.5.

    Texts are never truncated. A null or empty text has no features, so its score depends only on
    the model's bias. Identical texts get identical scores.
    """

    def kernel(texts: pa.Array) -> tuple:
        scores = 0.5 + 0.5 * np.tanh(SCORE_SLOPE * model.margins(texts) / 2)
        return scores, (scores >= 0.5).astype(np.int32)

    return with_kernel_columns(docs, text, kernel, "score double, predicted int")


def extract_features(texts: pa.Array) -> RaggedArray:
    """Return the distinct feature indices of each text."""
    words = split_words(texts)
    streams = (
        (words.hashes, WORD_NGRAM_SIZES, 0),
        (_word_shapes(words), SHAPE_NGRAM_SIZES, HASH_BUCKETS),
    )
    row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * NUM_FEATURES
    keys = []
    for tokens, ngram_sizes, feature_offset in streams:
        for n in ngram_sizes:
            grams = ngrams(tokens, n)
            buckets = (grams.values & np.uint64(HASH_BUCKETS - 1)).astype(np.int32)
            keys.append(
                np.repeat(row_offsets[:-1] + feature_offset, grams.sizes) + buckets
            )
    distinct, _ = unique_counts(np.concatenate(keys))
    return RaggedArray(distinct % NUM_FEATURES, np.searchsorted(distinct, row_offsets))


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return each feature's log-count ratio of class 1 to class 0, from per-class document counts.

    The ``smoothing`` pseudocounts are split in proportion to the class totals, so an unseen feature
    has ratio 0.
    """
    totals = counts.sum(axis=0) + 1.0
    frequencies = (counts + smoothing * totals / totals.sum()) / totals
    return np.log(frequencies[:, 1] / frequencies[:, 0]).astype(np.float32)


def fit_hinge(
    rows: list[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    max_passes: int = 15,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise their squared L2 norm / 2 + cost * total hinge loss.

    Each step solves exactly for the dual variable of one row, clipped to between 0 and ``cost``.
    """
    vectors = [
        ratios[row] / np.float32(_l2_norm(ratios[row] @ ratios[row])) for row in rows
    ]
    curvatures = [float(vector @ vector) + 1 for vector in vectors]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        largest_step = 0.0
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights.take(rows[i]) @ vectors[i] + bias) - 1
            step = min(max(duals[i] - gradient / curvatures[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[rows[i]] += step * signs[i] * vectors[i]
                bias += step * signs[i]
                largest_step = max(largest_step, abs(step) * curvatures[i])
        if largest_step < tolerance:
            break
    return weights, float(bias)


def _l2_norm(sum_of_squares):
    """Return the smoothed L2 norm used to normalise vectors, so long texts do not outweigh short ones."""
    return np.sqrt(sum_of_squares + 1.0)


def _word_shapes(words: TokenizedText) -> RaggedArray:
    """Hash the classes of each word's first and last two bytes, and whether it repeats the previous word."""
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes
    shapes = (run_start_mask(hashes.values) | run_start_mask(hashes.owners)).astype(
        np.uint64
    )
    for byte_offsets in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[data[byte_offsets]]
    return RaggedArray(mix64(shapes), hashes.bounds)


def _feature_counts(examples: DataFrame) -> np.ndarray:
    def kernel(batch: pa.RecordBatch) -> tuple:
        features = extract_features(batch["text"])
        return unique_counts(
            2 * features.values + np.repeat(batch["label"].to_numpy(), features.sizes)
        )

    key_counts = count_keys(examples.select("text", "label"), kernel).toArrow()
    counts = np.zeros(2 * NUM_FEATURES)
    counts[key_counts["key"].to_numpy()] = key_counts["total"].to_numpy()
    return counts.reshape(NUM_FEATURES, 2)


def _sample_training_data(
    examples: DataFrame, max_rows: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and +1/-1 labels of one text per key, for up to ``max_rows`` keys in key order."""
    keys = (
        examples.select("key")
        .distinct()
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_rows)
    )
    grouped = examples.join(F.broadcast(keys), "key").groupBy("key", "label")
    sample = with_kernel_columns(
        grouped.agg(F.max("text").alias("text")),
        "text",
        lambda texts: [extract_features(texts).to_arrow()],
        "features array<int>",
    )
    table = sample.select("key", "label", "features").toArrow()
    order = np.argsort(table["key"].to_numpy())
    rows = [features.values.to_numpy() for features in table["features"]]
    return [rows[i] for i in order], 2.0 * table["label"].to_numpy()[order] - 1
