"""Exact Jaccard similarity self-join on word shingles, using multi-token prefix filtering.

Shingles are ordered by document frequency and bucketed into frequency classes. Two similar sets
must share a single rare shingle, or a combination of two or three frequent ones, within their
extended prefixes (Wang et al., "Local Similarity Search for Unstructured Text", 2016).
A combination of frequent shingles is itself rare, so common phrases generate few candidates.

Exact duplicates are collapsed before the join. Sets that share a signature are first verified
against a pivot set, which connects a near-duplicate cluster with one comparison per member. All
remaining cross-component pairs are then checked, so the components match those of the full join.
With ``every_link``, all candidates are verified. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs
from trendmill.llm.groups import (
    FIRST,
    SECOND,
    join_lookup,
    content_digest,
    assign_tiles,
    salted_join,
    stored,
    with_components,
)
from trendmill.llm.kernels import with_kernel_columns, sanitize_text
from trendmill.llm.records import PACKED_SCHEMA, Bucket, Exchange, process_by_bucket
from trendmill.llm.words import (
    GOLDEN_GAMMA,
    RaggedArray,
    bounds_from_sizes,
    ngrams,
    run_start_mask,
    split_words,
    unique_counts,
)
from trendmill.operators.components import connected_components
from trendmill.operators.salted import lookup_join, bloom_filter_join
from trendmill.runtime import UsageError

# Document frequencies above which a shingle is indexed in pairs and in triples, respectively.
FREQUENCY_CLASS_LIMITS = (16, 256)
SKETCH_WORDS = 16
BLOCK_ROWS = 128
# The prefilter samples the fraction of shingles that a match may lack, plus this margin.
PREFILTER_MARGIN = Fraction(15, 100)
PREFILTER_COPY_LIMIT = 100
SHINGLE_OWNER_DTYPE = np.dtype([("key", "<i8"), ("owner", "<i8")])
OWNER_COUNT_DTYPE = np.dtype([("key", "<i8"), ("count", "<i4")])
PAIR_COLUMNS = ("a.node AS node", "b.node AS other")


class JaccardJoinResult(NamedTuple):
    """The result of `jaccard_join`.

    ``documents``: one row per input row, with its key, text ``digest``, ``n_shingles``,
    ``component_id`` and ``kept``, which flags one representative document per component.

    ``links``: verified pairs (``id``, ``other_id``) of distinct texts and their ``jaccard``. They
    span every component. Unless ``every_link`` is set, pairs that are already transitively
    connected may be omitted. Exact duplicates are represented by their smallest key.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    every_link: bool = False,
) -> JaccardJoinResult:
    """Cluster documents that are linked by a Jaccard similarity of at least ``threshold``.

    With ``every_link``, each linked pair of distinct texts is listed exactly once, and documents
    gain ``n_links``: the number of other rows they link to directly, including exact duplicates. A
    near-duplicate cluster then costs one comparison per pair instead of one per member.

    Text is split on ASCII whitespace and A-Z is lowercased. Texts are never truncated, and one
    with fewer than ``shingle_words`` words is a single shingle. A null or blank text has no links.
    A component's id is its smallest key, and is null only if all its keys are null. Rows with a
    duplicate key are separate documents; rows with the same key and text get the same result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise UsageError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(str(threshold)).limit_denominator(10**6)
    texts = docs.select(
        F.col(key).alias("id"),
        content_digest(F.col(text)).alias("digest"),
        sanitize_text(text),
    )
    samples = stored(
        _sample_shingles(texts, shingle_words, min_jaccard), "shingle-outline"
    )
    text_groups = samples.where("digest IS NOT NULL").groupBy("digest", "n_shingles")
    text_groups = stored(
        text_groups.agg(*aliased_exprs(members="count(*)", id="min(id)")), "copies"
    )

    sets = _build_shingle_sets(
        texts, _prefilter_candidates(samples, text_groups, min_jaccard), shingle_words
    )
    prefix_index = stored(_build_prefix_index(sets, min_jaccard), "signatures")
    group_stats = text_groups.drop("n_shingles")
    output_cols = ["n_shingles", "component_id", "kept", "digest"]
    if every_link:
        links, roots = _find_all_links(prefix_index, sets, min_jaccard)
        group_stats = _with_link_counts(group_stats, sets, links)
        output_cols += aliased_exprs(n_links="coalesce(n_links, 0)")
    else:
        links, roots = _find_spanning_links(prefix_index, sets, min_jaccard)

    members = with_components(samples.drop("screened"), group_stats, sets, roots)
    return JaccardJoinResult(
        members.select(F.col("id").alias(key), *output_cols),
        links.select("id", "other_id", "jaccard"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **join_options
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` component, chosen among those with its smallest key."""
    members = jaccard_join(docs, key=key, text=text, **join_options).documents
    members = members.where("n_shingles > 0")
    counts = members.groupBy(F.col(key).alias("id"), "digest", "kept").count()
    duplicates = stored(
        counts.where("NOT kept OR count > 1").drop("count"), "duplicates"
    )
    join_keys = {"id": F.col(key), "digest": content_digest(F.col(text))}
    unique_rows = join_lookup(docs, duplicates, F.col(key), **join_keys).where(
        "kept IS NULL"
    )
    if duplicates.where("kept").isEmpty():
        return unique_rows.select("row.*")
    repeated_rows = join_lookup(
        docs, duplicates.where("kept"), F.col(key), "inner", **join_keys
    )
    return unique_rows.union(repeated_rows.dropDuplicates(list(join_keys))).select(
        "row.*"
    )


def shingle_sets(texts: pa.Array, n: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text."""
    words = split_words(texts).hashes
    grams, sets = ngrams(words, n), []
    for i, size in enumerate(words.sizes):
        if 0 < size < n:
            sets.append(
                ngrams(RaggedArray(words.of(i), np.array([0, size])), size).values
            )
        else:
            sets.append(unique_counts(grams.of(i))[0])
    return RaggedArray(
        np.concatenate(sets), bounds_from_sizes([len(shingles) for shingles in sets])
    )


def prefix_signatures(
    size: int, shingles: np.ndarray, frequencies: np.ndarray, min_jaccard: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a set's signatures, each with the maximum overlap if it is the first one shared.

    ``size`` is the full set size; ``shingles`` holds only those that also occur in other sets, in
    the global order. Each frequency class is hashed into buckets to limit the number of
    combinations. A set that shares no ``k``-combination from a bucket lacks all but at most
    ``k - 1`` of that bucket's shingles. The prefix is extended until a set with no shared signature
    cannot reach the required overlap.

    Bucketing depends on the size tier of the smaller set in a pair, so a set is indexed for every
    tier from that of its smallest possible match up to its own.
    """
    min_overlap = math.ceil(min_jaccard * size)
    for tier in range(min_overlap.bit_length() - 1, size.bit_length()):
        # With more buckets than this, even the full set might not yield enough combinations.
        max_buckets = (math.ceil(min_jaccard * 2**tier) - 1) // sum(
            range(len(FREQUENCY_CLASS_LIMITS) + 1)
        )
        n_buckets = min(math.ceil((1 - min_jaccard) * 2**tier), max_buckets)
        freq_classes = np.searchsorted(
            FREQUENCY_CLASS_LIMITS if n_buckets else (), frequencies
        )
        buckets = defaultdict(list)
        max_overlap = len(shingles)
        for shingle, freq_class in zip(
            map(int, shingles), map(int, freq_classes), strict=True
        ):
            if max_overlap < min_overlap:
                break
            bucket = buckets[freq_class, shingle % n_buckets] if freq_class else []
            for others in combinations(bucket, freq_class):
                yield (
                    shingle + sum(others) + tier * int(GOLDEN_GAMMA)
                ) % 2**63, max_overlap
            max_overlap -= len(bucket) >= freq_class
            bucket.append(shingle)


def _prefilter_fraction(min_jaccard: Fraction) -> Fraction:
    return min(1 - min_jaccard + PREFILTER_MARGIN, Fraction(1))


def _sample_shingles(texts: DataFrame, n: int, min_jaccard: Fraction) -> DataFrame:
    """Return each document's shingle count and a hash-range sample of its shingles."""
    max_hash = np.uint64(math.floor(_prefilter_fraction(min_jaccard) * (2**64 - 1)))

    def kernel(batch: pa.Array) -> tuple:
        sets = shingle_sets(batch, n)
        return sets.sizes, sets.where(sets.values <= max_hash).to_arrow()

    return with_kernel_columns(
        texts, "text", kernel, "n_shingles long, screened array<long>"
    ).selectExpr(
        "id", "IF(n_shingles > 0, digest, NULL) AS digest", "n_shingles", "screened"
    )


def _prefilter_candidates(
    samples: DataFrame, text_groups: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return one document per distinct text that may share enough shingles to have a match.

    The sample rules out most texts by finding too many shingles that occur in no other text. The
    remaining texts go on to the full frequency count.
    """
    expected_records = (
        samples.agg(F.sum("n_shingles")).first()[0] or 0
    ) * _prefilter_fraction(min_jaccard)
    owner_exchange = Exchange.sized(
        samples.sparkSession, OWNER_COUNT_DTYPE, expected_records
    )

    def emit_records(batch: pa.RecordBatch) -> np.ndarray:
        shingles = RaggedArray.from_arrow(batch["text"])
        owners = np.repeat(batch["owner"].to_numpy(), shingles.sizes)
        return np.rec.fromarrays([shingles.values, owners], SHINGLE_OWNER_DTYPE)

    def count_unshared(bucket: Bucket) -> tuple:
        is_unshared = run_start_mask(bucket.records["key"]) & ~bucket.has_other_owners()
        return owner_exchange.pack(
            np.rec.fromarrays(
                unique_counts(bucket.records["owner"][is_unshared]), OWNER_COUNT_DTYPE
            )
        )

    def sum_counts(bucket: Bucket) -> tuple:
        run_starts = np.flatnonzero(run_start_mask(bucket.records["key"]))
        return bucket.records["key"][run_starts], np.add.reduceat(
            bucket.records["count"], run_starts
        )

    # Exact duplicates share an owner and cannot be split, so large groups send only their first id.
    large_groups = text_groups.where(f"members > {PREFILTER_COPY_LIMIT}").selectExpr(
        "digest", "struct(id) AS first"
    )
    owner_samples = lookup_join(samples, large_groups, ["digest"], "id", "left")
    owner_samples = owner_samples.where("first IS NULL OR first.id <=> id").selectExpr(
        "xxhash64(digest) AS owner", "screened AS text"
    )
    counts = process_by_bucket(
        owner_samples,
        emit_records,
        SHINGLE_OWNER_DTYPE,
        expected_records,
        count_unshared,
        PACKED_SCHEMA,
    )
    unshared = owner_exchange.receive(counts, sum_counts, "owner long, unshared long")
    max_overlap = "n_shingles - coalesce(unshared, 0)"
    candidates = text_groups.join(
        unshared, F.expr("xxhash64(digest) = owner"), "left"
    ).where(
        f"({max_overlap}) * {min_jaccard.denominator} >= n_shingles * {min_jaccard.numerator}"
    )
    return stored(candidates.select("id", "digest"), "possible-partners")


def _build_shingle_sets(texts: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Build each candidate's shingle set, node id and sketch (one parity bit per hash bucket)."""

    def kernel(batch: pa.Array) -> tuple:
        sets = shingle_sets(batch, n)
        n_bits = 64 * SKETCH_WORDS
        buckets = sets.owners * n_bits + sets.values.view(np.int64) % n_bits
        sketches = np.packbits(
            np.bincount(buckets, minlength=len(batch) * n_bits) & 1
        ).view(np.int64)
        bounds = np.arange(len(batch) + 1) * SKETCH_WORDS
        return sets.sizes, sets.to_arrow(), RaggedArray(sketches, bounds).to_arrow()

    distinct_texts = bloom_filter_join(
        texts, candidates, ["id", "digest"], "id"
    ).dropDuplicates(["digest"])
    sets = with_kernel_columns(
        distinct_texts,
        "text",
        kernel,
        "size long, shingles array<long>, sketch array<long>",
    )
    return stored(
        sets.drop("text").withColumn("node", F.monotonically_increasing_id()), "sets"
    )


def _build_prefix_index(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    tokens = sets.selectExpr("node", "explode(shingles) AS shingle")
    counts = (
        tokens.groupBy("shingle")
        .agg(*aliased_exprs(members="count(*)"))
        .where("members > 1")
    )
    counts = stored(counts, "shingle-counts").withColumn("frequency", F.col("members"))
    sorted_shingles = (
        salted_join(tokens, counts, ["shingle"], "node")
        .groupBy("node")
        .agg(
            *aliased_exprs(
                shared="sort_array(collect_list(struct(frequency, shingle)))"
            )
        )
    )

    @F.arrow_udf("array<struct<signature: long, room: long>>")
    def signatures(
        sizes: pa.Array, shingles: pa.Array, frequencies: pa.Array
    ) -> pa.Array:
        result_type = pa.list_(
            pa.struct([("signature", pa.int64()), ("room", pa.int64())])
        )
        signatures_by_set = (
            prefix_signatures(
                size.as_py(),
                hashes.values.to_numpy(),
                freqs.values.to_numpy(),
                min_jaccard,
            )
            for size, hashes, freqs in zip(sizes, shingles, frequencies, strict=True)
        )
        return pa.concat_arrays(
            [pa.array([list(entries)], result_type) for entries in signatures_by_set]
        )

    return sorted_shingles.join(sets, "node").select(
        "node",
        "size",
        "sketch",
        F.inline(signatures("size", "shared.shingle", "shared.frequency")),
    )


def _find_spanning_links(
    prefix_index: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return enough links to span every component, and the component root of each linked set."""
    links = _verify_candidates(
        _pairs_with_pivots(prefix_index, min_jaccard), sets, min_jaccard
    )
    roots = connected_components(links, "node", "other")
    node_roots = roots.union(roots.selectExpr("root AS node", "root").distinct())
    extra_links = _verify_candidates(
        _unconnected_pairs(prefix_index.join(node_roots, "node", "left"), min_jaccard),
        sets,
        min_jaccard,
    )
    roots = connected_components(
        extra_links.select("node", "other").union(roots), "node", "other"
    )
    return links.union(extra_links), roots


def _find_all_links(
    prefix_index: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct texts, and the component root of each linked set."""
    unconnected = prefix_index.withColumn("root", F.lit(None).cast("long"))
    # Normalize pair order, which can differ between the tiles of different signatures.
    candidates = _unconnected_pairs(unconnected, min_jaccard).selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    links = _verify_candidates(candidates, sets, min_jaccard)
    return links, connected_components(links, "node", "other")


def _with_link_counts(
    text_groups: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` to each distinct text without expanding exact duplicates into pairs."""
    nodes = stored(
        sets.select("node", "digest").join(text_groups.drop("id"), "digest"), "nodes"
    )
    directed_edges = links.selectExpr(
        "stack(2, node, other, other, node) AS (own, node)"
    )
    neighbors = lookup_join(directed_edges, nodes.drop("digest"), ["node"], "own")
    degrees = neighbors.groupBy(*aliased_exprs(node="own")).agg(
        *aliased_exprs(links="sum(members)")
    )
    degrees_by_digest = degrees.join(nodes, "node").select("digest", "links")
    return text_groups.join(degrees_by_digest, "digest", "left").selectExpr(
        *text_groups.columns, "members - 1 + coalesce(links, 0) AS n_links"
    )


def _candidate_filter(min_jaccard: Fraction) -> str:
    """Build the SQL predicate for the length, positional and sketch filters on ``a`` and ``b``.

    The Hamming distance of two sketches is a lower bound on the size of the symmetric difference.
    """
    num = min_jaccard.numerator
    denom = min_jaccard.denominator
    total_size = "(a.size + b.size)"
    hamming_distance = " + ".join(
        f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH_WORDS)
    )
    return f"""least(a.room, b.room) * {denom + num} >= {total_size} * {num}
               AND ({hamming_distance}) * {denom + num}L <= {total_size} * {denom - num}"""


def _pairs_with_pivots(prefix_index: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair each set with each signature's pivot: the set with the lowest share of rarer shingles."""
    pivot_expr = "max(struct(room / size AS typical, node, size, room, sketch))"
    pivots = prefix_index.groupBy("signature").agg(
        *aliased_exprs(members="count(*)", b=pivot_expr)
    )
    members = prefix_index.selectExpr(
        "signature", "struct(node, size, room, sketch) AS a"
    )
    pairs = salted_join(
        members, stored(pivots.where("members > 1"), "pivots"), ["signature"], "a.node"
    )
    return pairs.where(
        f"a.node <> b.node AND {_candidate_filter(min_jaccard)}"
    ).selectExpr(*PAIR_COLUMNS)


def _unconnected_pairs(prefix_index: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return candidate pairs that share a signature but not a ``root`` (null for unconnected sets).

    In a linked pair, the smaller set's overlap bound (``room``) always allows a match of its own
    size. Unconnected sets below that bound cannot match each other, so they are assigned to one
    group (``party``) and, like the members of a component, are not compared with each other.
    """
    below_bound = f"room * {min_jaccard.denominator + min_jaccard.numerator} < size * {2 * min_jaccard.numerator}"
    labelled = prefix_index.selectExpr(
        "* EXCEPT (root)", f"coalesce(root, IF({below_bound}, -1, node)) AS party"
    )
    tiles = stored(
        assign_tiles(labelled, "signature", "party", "node", BLOCK_ROWS), "tiles"
    )
    join_condition = f"""a.signature = b.signature AND a.tile = b.tile AND a.party <> b.party
               AND (a.side = {FIRST} OR a.node < b.node) AND {_candidate_filter(min_jaccard)}"""
    left = tiles.where(f"side <> {SECOND}")
    right = tiles.where(f"side <> {FIRST}")
    return (
        left.alias("a")
        .join(right.alias("b"), F.expr(join_condition))
        .selectExpr(*PAIR_COLUMNS)
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    pairs = joined = stored(candidates.distinct(), "candidates")
    for node_col, prefix in (("node", ""), ("other", "other_")):
        side_sets = sets.selectExpr(
            f"node AS {node_col}", f"id AS {prefix}id", f"shingles AS {prefix}shingles"
        )
        referenced_sets = (
            pairs.groupBy(node_col)
            .agg(*aliased_exprs(members="count(*)"))
            .join(side_sets, node_col)
        )
        joined = salted_join(
            joined, stored(referenced_sets, "sets"), [node_col], "node, other"
        )
    overlaps = joined.selectExpr(
        "node",
        "other",
        "id",
        "other_id",
        "bigint(size(shingles)) + size(other_shingles) AS total",
        "explode(array(bigint(size(array_intersect(shingles, other_shingles))))) AS shared",
    )
    similar = overlaps.where(
        f"shared * {min_jaccard.denominator} >= (total - shared) * {min_jaccard.numerator}"
    )
    return stored(
        similar.selectExpr("*", "shared / (total - shared) AS jaccard"), "links"
    )
