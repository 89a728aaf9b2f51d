"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree recursively splits the vectors along random directions. Vectors close to a split go to
both children (Liu et al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms",
2004). Vectors within a leaf are compared exactly, and the links form connected components.

Candidate pairs are never shuffled. A pair is counted only in the first leaf its vectors share, and
each leaf emits just a link count and one edge per vector. Exact duplicates are compared as a single
vector. Vectors within half the threshold angle of a hotspot (a dense cluster) centroid are not
compared with each other, since they are guaranteed to link.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs
from trendmill.llm.groups import (
    FIRST,
    ONLY,
    SECOND,
    content_digest,
    assign_tiles,
    stored,
    with_components,
)
from trendmill.llm.words import (
    GOLDEN_GAMMA,
    RaggedArray,
    bounds_from_sizes,
    find_sorted,
    mix64,
)
from trendmill.operators.components import connected_components
from trendmill.runtime import UsageError

# Approximate minimum number of sampled vectors used to fit a split.
MIN_SPLIT_SAMPLES = 64
# A region is a hotspot if at least this many sampled vectors link with one of its vectors.
MIN_HOTSPOT_SAMPLES = 8
NUM_TRIAL_PAIRS = 2000
ROUTING_BATCH_SIZE = 512


@dataclass(frozen=True)
class SpillTree:
    """A tree with one projection direction per level and one overlap range per node.

    Vectors in the overlap range are routed to both children. Nodes deeper than the sample can
    support reuse the range of their last fitted ancestor.
    """

    directions: np.ndarray
    overlaps: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator
    ) -> SpillTree:
        directions = rng.standard_normal((depth, sample.shape[1]))
        cells, overlaps = [np.arange(len(sample))], []
        for projections in directions @ sample.T:
            quantiles = (1 - spill) / 2, (1 + spill) / 2
            overlaps.append(
                np.array([np.quantile(projections[cell], quantiles) for cell in cells])
            )
            if len(cells[-1]) >= 2 * MIN_SPLIT_SAMPLES:
                sorted_cells = (cell[np.argsort(projections[cell])] for cell in cells)
                cells = [
                    half for cell in sorted_cells for half in np.array_split(cell, 2)
                ]
        return cls(directions, overlaps)

    def route(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row and leaf indices, one entry per leaf a vector reaches."""
        rows = np.arange(len(unit_vectors))
        nodes = np.zeros(len(unit_vectors), np.int64)
        for level, projections in enumerate(self.directions @ unit_vectors.T):
            overlaps = self.overlaps[level]
            low, high = overlaps[nodes // (2**level // len(overlaps))].T
            left = projections[rows] <= high
            right = projections[rows] > low
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes


@dataclass(frozen=True)
class SpillForest:
    """Spill trees and hotspot centroids, both bounded by the sample size."""

    trees: Sequence[SpillTree]
    centres: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        depth: int,
        spill: float,
        threshold: float,
        recall: float,
    ) -> SpillForest:
        """Add trees until a ``recall`` fraction of trial pairs at the threshold share a leaf."""
        rng = np.random.default_rng(0)
        sample, centroids = _collapse_hotspots(sample, threshold)
        anchors = sample[rng.integers(len(sample), size=NUM_TRIAL_PAIRS)]
        noise = rng.standard_normal(anchors.shape)
        noise = _normalize_vectors(
            noise - anchors * np.sum(noise * anchors, axis=1, keepdims=True)
        )
        neighbors = _normalize_vectors(
            threshold * anchors + math.sqrt(1 - threshold**2) * noise
        )

        trees, recalled_pairs = [], set()
        while len(recalled_pairs) < recall * NUM_TRIAL_PAIRS:
            trees.append(SpillTree.fit(sample, depth, spill, rng))
            routes = (
                set(zip(*trees[-1].route(side), strict=True))
                for side in (anchors, neighbors)
            )
            recalled_pairs.update(row for row, _ in set.intersection(*routes))
        return cls(trees, centroids, threshold)

    def place(self, vectors: pa.ListArray) -> pa.StructArray:
        """Return each vector's leaf ids and its hotspot id, or null if it is in no hotspot."""
        unit_vectors = _fold_to_length(vectors, self.centres.shape[1])
        lengths = vectors.value_lengths().to_numpy().astype(np.uint64)
        rows, leaves = [], []
        for tree_idx, tree in enumerate(self.trees):
            tree_rows, nodes = tree.route(unit_vectors)
            rows.append(tree_rows)
            leaves.append(
                mix64(
                    mix64(lengths[tree_rows] * GOLDEN_GAMMA + tree_idx)
                    + nodes.astype(np.uint64)
                )
            )
        rows = np.concatenate(rows)
        leaves = np.concatenate(leaves)
        leaves_by_row = RaggedArray(
            leaves[np.argsort(rows, kind="stable")],
            bounds_from_sizes(np.bincount(rows)),
        )

        cos_half_angle = math.sqrt((1 + self.threshold) / 2) + 1e-9
        nearest = np.c_[
            unit_vectors @ self.centres.T, np.full(len(unit_vectors), cos_half_angle)
        ].argmax(axis=1)
        no_hotspot = (nearest == len(self.centres)) | (lengths != unit_vectors.shape[1])
        hotspot_ids = pa.array(nearest, mask=no_hotspot)
        return pa.StructArray.from_arrays(
            [leaves_by_row.to_arrow(), hotspot_ids], ["leaves", "spot"]
        )


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 256,
    spill: float = 0.1,
    max_fit_rows: int = 8192,
) -> DataFrame:
    """Cluster near-duplicates, returning the key, ``n_links``, ``component_id`` and ``kept`` per row.

    Two vectors link only if their double-precision cosine similarity is at least ``threshold``.
    Recall is about ``recall`` for pairs exactly at the threshold, and higher for closer pairs.
    Splits are fitted on at most ``max_fit_rows`` distinct vectors, but every vector is indexed, and
    a leaf that exceeds ``leaf_size`` is still compared exhaustively, in tiles.

    A component's id is its smallest key, and rows with that key are marked ``kept``. The id is null
    only if all of its keys are null. Vectors that are null, empty or zero, or contain a null or
    non-finite value, have no links. Vectors of different lengths never link. Duplicate rows link
    with each other.
    """
    if not (
        0 < threshold <= 1 and 0 < recall < 1 and 0 <= spill <= 0.5 and leaf_size > 1
    ):
        raise UsageError("The threshold, recall, spill or leaf size is out of range")
    is_valid = """exists(vector, x -> x <> 0)
                AND NOT exists(vector, x -> x IS NULL OR NOT abs(x) < double('inf'))"""
    rows = embeddings.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    rows = rows.withColumn(
        "digest", F.when(F.expr(is_valid), content_digest(F.col("vector")))
    )
    distinct_vectors = (
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*aliased_exprs(members="count(*)", id="min(id)", vector="first(vector)"))
    )
    nodes = stored(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    depth = math.ceil(math.log(max(nodes.count() / leaf_size, 1), 2 / (1 + spill)))
    forest = SpillForest.fit(
        _collect_fit_sample(nodes, max_fit_rows), depth, spill, threshold, recall
    )
    assignments = stored(
        nodes.select("node", "members", F.inline(F.array(_assign_leaves(forest)))),
        "leaves",
    )
    edges = stored(
        _leaf_links(nodes, assignments, threshold, 2 * leaf_size), "vector-links"
    )
    edges = edges.union(_hotspot_links(assignments))

    degrees = edges.groupBy("node").agg(*aliased_exprs(links="sum(links)"))
    digest_stats = nodes.join(degrees, "node", "left").selectExpr(
        "digest", "members", "id", "members - 1 + coalesce(links, 0) AS n_links"
    )
    roots = connected_components(edges, "node", "root")
    row_digests = stored(rows.select("id", "digest"), "vector-digests")
    return with_components(row_digests, digest_stats, nodes, roots).select(
        F.col("id").alias(key),
        *aliased_exprs(n_links="coalesce(n_links, 0)"),
        "component_id",
        *aliased_exprs(kept="id <=> component_id"),
    )


def _collect_fit_sample(nodes: DataFrame, max_rows: int) -> np.ndarray:
    """Collect the vectors with the smallest digests, resized to their most common length."""
    sampled_digests = nodes.select("digest").orderBy("digest").limit(max_rows)
    table = (
        nodes.join(F.broadcast(sampled_digests), "digest")
        .select("digest", "vector")
        .toArrow()
    )
    if not table.num_rows:
        return np.ones((1, 1))
    vectors = table.sort_by("digest")["vector"].combine_chunks()
    return _fold_to_length(vectors, np.bincount(vectors.value_lengths()).argmax())


def _collapse_hotspots(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample with each hotspot replaced by its centroid, along with the centroids.

    Without this, every median split would cut through a hotspot. If too few vectors remain, the
    sample is padded with random ones.
    """
    batches = np.array_split(sample, math.ceil(len(sample) / ROUTING_BATCH_SIZE))
    degrees = np.concatenate(
        [(batch @ sample.T >= threshold).sum(axis=1) for batch in batches]
    )
    unassigned = np.ones(len(sample), bool)
    centroids = []
    for row in np.argsort(-degrees, kind="stable")[
        : np.count_nonzero(degrees >= MIN_HOTSPOT_SAMPLES)
    ]:
        in_hotspot = unassigned[row] and unassigned & (
            sample @ sample[row] >= threshold
        )
        if in_hotspot.sum() >= MIN_HOTSPOT_SAMPLES:
            centroids.append(sample[in_hotspot].mean(axis=0))
            unassigned &= ~in_hotspot
    centroids = _normalize_vectors(np.reshape(centroids, (-1, sample.shape[1])))
    padding_shape = (
        max(MIN_SPLIT_SAMPLES - unassigned.sum() - len(centroids), 0),
        sample.shape[1],
    )
    padding = _normalize_vectors(
        np.random.default_rng(0).standard_normal(padding_shape)
    )
    return np.vstack([sample[unassigned], centroids, padding]), centroids


def _assign_leaves(forest: SpillForest):
    def route_vectors(vectors):
        offsets = range(0, len(vectors), ROUTING_BATCH_SIZE)
        return pa.concat_arrays(
            [forest.place(vectors.slice(i, ROUTING_BATCH_SIZE)) for i in offsets]
        )

    return F.arrow_udf(route_vectors, "leaves array<long>, spot long")("vector")


def _hotspot_links(assignments: DataFrame) -> DataFrame:
    """Count the links within each hotspot without comparing vectors.

    The number of hotspots is bounded by the sample size, so their totals are safe to broadcast.
    """
    hotspot_nodes = assignments.where("spot IS NOT NULL")
    hotspots = hotspot_nodes.groupBy("spot").agg(
        *aliased_exprs(root="min(node)", total="sum(members)")
    )
    return hotspot_nodes.join(F.broadcast(hotspots), "spot").selectExpr(
        "node", "root", "total - members AS links"
    )


def _leaf_links(
    nodes: DataFrame, assignments: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return one row per tile and linked vector, with its link count and local component root."""
    node_leaves = assignments.selectExpr("node", "spot", "explode(leaves) AS leaf")
    tiles = assign_tiles(node_leaves, "leaf", "spot", "node", block_size).drop("spot")
    tiled_vectors = tiles.join(
        assignments.join(nodes.select("node", "vector"), "node"), "node"
    )
    return tiled_vectors.groupBy("leaf", "tile").applyInArrow(
        lambda tile: _compare_tile(tile, threshold), "node long, root long, links long"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    values = tile["vector"].combine_chunks().flatten().to_numpy()
    unit_vectors = _normalize_vectors(values.reshape(tile.num_rows, -1))
    sides = tile["side"].to_numpy()
    hotspot_ids = tile["spot"].fill_null(-1).to_numpy()
    left = np.flatnonzero(sides != SECOND)
    right = np.flatnonzero(sides != FIRST)
    adjacency = unit_vectors[left] @ unit_vectors[right].T >= threshold
    adjacency &= (hotspot_ids[left, None] != hotspot_ids[right]) | (
        hotspot_ids[right] < 0
    )
    if sides[0] == ONLY:
        adjacency = np.triu(adjacency, 1)

    row_mask = adjacency.any(axis=1)
    col_mask = adjacency.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    adjacency = adjacency[row_mask][:, col_mask]
    left_idx, right_idx = np.nonzero(
        adjacency & ~_shares_earlier_leaf(tile, left, right)
    )
    src = np.r_[left[left_idx], right[right_idx]]
    dst = np.r_[right[right_idx], left[left_idx]]
    link_counts = np.bincount(
        src, tile["members"].to_numpy()[dst], tile.num_rows
    ).astype(np.int64)
    roots = np.arange(tile.num_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    nodes = tile["node"].to_numpy()
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _shares_earlier_leaf(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the left-right row pairs that share a leaf with a smaller id than the tile's."""
    leaves = RaggedArray.from_arrow(tile["leaves"].combine_chunks())
    is_candidate = np.isin(leaves.owners, np.r_[left, right])
    earlier_leaves = leaves.where(
        is_candidate & (leaves.values < tile["leaf"][0].as_py())
    )
    leaf_ids, counts = np.unique(earlier_leaves.values, return_counts=True)
    columns = find_sorted(leaf_ids[counts > 1], earlier_leaves.values)
    membership = np.zeros((tile.num_rows, np.count_nonzero(counts > 1)), np.float32)
    membership[earlier_leaves.owners[columns >= 0], columns[columns >= 0]] = 1
    return membership[left] @ membership[right].T > 0


def _fold_to_length(vectors: pa.ListArray, length: int) -> np.ndarray:
    """Resize and normalize vectors, zero-padding shorter ones and wrapping longer ones around."""
    ragged = RaggedArray.from_arrow(vectors)
    row_idx = ragged.owners
    flat_idx = (
        row_idx * length + (np.arange(len(row_idx)) - ragged.bounds[row_idx]) % length
    )
    return _normalize_vectors(
        np.bincount(flat_idx, ragged.values, len(vectors) * length).reshape(-1, length)
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, rescaling first so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)
