"""Tests for word hashing and the helpers that run kernels and handle skewed groups."""

import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import create_partitioned_df
from tests.stops import assert_recovers_from_shuffle_loss
from trendmill.llm import kernels, records
from trendmill.llm.groups import (
    FIRST,
    LOW_FOOTPRINT_SETTINGS,
    ONLY,
    SECOND,
    assign_tiles,
    salted_join,
    stored,
)
from trendmill.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    ngrams,
    split_words,
    unique_counts,
)

TEXTS = st.lists(
    st.none() | st.text("abAB \t\n.é😀\0\xa0", max_size=40), min_size=1, max_size=5
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n, split_on_whitespace):
    pattern = rb"[^\x20\x09-\x0D]+" if split_on_whitespace else rb"[0-9a-z\x80-\xFF]+"
    alphabet = NOT_SPACE if split_on_whitespace else ALPHANUMERIC
    ngram_hashes = ngrams(split_words(pa.array(texts, pa.string()), alphabet).hashes, n)
    pairs = set()
    for text_index, text in enumerate(texts):
        tokens = re.findall(pattern, (text or "").encode().lower())
        expected = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        pairs |= set(zip(expected, ngram_hashes.of(text_index).tolist(), strict=True))
    assert (
        len(pairs)
        == len({gram for gram, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(split_words(pa.array([" ".join(variants)])).hashes.values)) == 100


def test_count_keys_is_exact_across_partial_flushes(spark, monkeypatch):
    monkeypatch.setattr(kernels, "HELD_COUNTS", 8)
    monkeypatch.setattr(kernels, "SLICE_BYTES", 20)
    lengths = [i * i % 31 for i in range(300)]
    df = create_partitioned_df(
        spark, [("x" * length,) for length in lengths], "text string"
    )
    counts_df = kernels.count_keys(
        df,
        lambda batch: unique_counts(
            np.array([len(text) for text in batch["text"].to_pylist()])
        ),
    )
    assert dict(counts_df.collect()) == Counter(lengths)


def test_kernel_runs_once_under_filter_and_tolerates_invalid_utf8(spark):
    df = spark.range(1).selectExpr("CAST(X'61FF62' AS STRING) AS text")
    lengths_df = kernels.with_kernel_columns(
        df, "text", lambda batch: [list(map(len, batch.to_pylist()))], "n int"
    )
    filtered_df = lengths_df.where("n = 3")
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.count() == 1


def test_salted_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(6000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    counts_df = stored(df.groupBy("key").agg(F.count("*").alias("members")), "counts")
    joined_df = salted_join(df, counts_df, ["key"], "id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500
    assert all(
        spark.conf.get(name) != value for name, value in LOW_FOOTPRINT_SETTINGS.items()
    )


def test_assign_tiles_pairs_rows_of_different_parties_exactly_once(spark):
    rows = [(n, "hot", 7 if n < 200 else None if n % 2 else n) for n in range(230)]
    rows += [(300, "alone", None), (301, "agreed", 1), (302, "agreed", 1)]
    rows += [(303, "two", None), (304, "two", None)]
    tiled_df = assign_tiles(
        create_partitioned_df(spark, rows, "n long, name string, party long"),
        "name",
        "party",
        "n",
        16,
    )
    tiles = defaultdict(lambda: defaultdict(list))
    for row in tiled_df.collect():
        tiles[row.name, row.tile][row.side].append(row.n)
    pair_counts = Counter(
        frozenset(pair)
        for tile in tiles.values()
        for pair in (*combinations(tile[ONLY], 2), *product(tile[FIRST], tile[SECOND]))
    )
    assert pair_counts == {
        frozenset((a[0], b[0])): 1
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and (a[2] is None or a[2] != b[2])
    }
    assert max(sum(map(len, tile.values())) for tile in tiles.values()) < 64


def test_process_by_bucket_splits_hot_keys_and_recovers_from_shuffle_loss(
    spark, as_on_a_cluster
):
    record_dtype = np.dtype([("key", "<i8"), ("owner", "<i8")])
    df = spark.range(3000, numPartitions=3).selectExpr(
        "xxhash64(id) AS owner",
        "concat_ws(' ', 'hot', id, id, 'pair' || (id DIV 2)) AS text",
    )

    def emit_records(batch):
        hashes = split_words(batch["text"]).hashes
        owners = batch["owner"].to_numpy()[hashes.owners]
        return np.rec.fromarrays([hashes.values.view(np.int64), owners], record_dtype)

    def count_records(bucket):
        return [len(bucket.records)], [bucket.has_other_owners().sum()]

    counts_df = records.process_by_bucket(
        df,
        emit_records,
        record_dtype,
        12_000,
        count_records,
        "records long, shared long",
    )
    assert_recovers_from_shuffle_loss(counts_df)
    totals, shared = zip(*counts_df.collect(), strict=True)
    assert (sum(totals), sum(shared)) == (12_000, 6000) and max(totals) < 2000
