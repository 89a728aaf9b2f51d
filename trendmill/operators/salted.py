"""Skew-resistant joins for tables in which one key holds a large share of the rows.

Adaptive query execution splits a hot key only if both join sides come directly from a shuffle, and
the typical right side, an aggregate by that key, does not. Instead, these joins assign rows to salt
buckets using a ``salt`` expression whose values vary within a key. Lookup rows are replicated only
to the buckets in which their key occurs, so rare keys add no overhead. Finding those buckets takes
a second pass over the key and salt, so materialize inputs that are expensive to compute.

All joins in this module are null-safe: a null key matches a null key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs

SALT_BUCKETS_PER_PARTITION = 4
# Maximum size of a broadcast lookup table, measured as JSON text.
BROADCAST_BYTES = 32 * 2**20
# Maximum number of 64-bit words in a Bloom filter (32 MB including the word indexes).
FILTER_WORDS = 2**21
BLOOM_FILTER_HASHES = 4
# Target and maximum filter load, with false positive rates of under 1% and about 20%.
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 16
WRITERS_PER_FOLDER = 8
# The column holding a row's writer task id, and the target range of rows per writer task.
WRITER = "_writer"
FEWEST_WRITER_ROWS = 2**12
MOST_WRITER_ROWS = 2**18
# Up to this many partitions, Spark by default writes a shuffle without buffering rows in memory.
UNBUFFERED_PARTITIONS = 200


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Measure ``lookup`` in an extra pass; broadcast it if small, otherwise use `salted_join`."""
    if _is_broadcastable(lookup):
        return _join(rows, F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, salt, how)


def bloom_filter_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized table like `lookup_join`, optimized for wide, mostly unmatched rows.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled. If the table would saturate the filter, a plain salted
    join is used. The filter depends only on the join key, so all three strategies give the same
    result.
    """
    if _is_broadcastable(lookup):
        return _join(rows, F.broadcast(lookup), keys, how)
    lookup_count = lookup.count()
    if lookup_count > FILTER_WORDS * MOST_KEYS_PER_WORD or not _keys_hash_compatible(
        rows, lookup, keys
    ):
        return salted_join(rows, lookup, keys, salt, how)
    probed = _with_bloom_match(
        rows, lookup, keys, min(lookup_count // KEYS_PER_WORD + 1, FILTER_WORDS)
    )
    joined = salted_join(probed.where("_may_match"), lookup, keys, salt, how)
    if how == "left":
        joined = joined.unionByName(
            probed.where("NOT _may_match"), allowMissingColumns=True
        )
    return joined.drop("_may_match")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner, left or semi join to a table of any size with few rows per key."""
    salted = _with_salt_bucket(rows, salt)
    salted_lookup = _join(
        salted.select(*keys, "_lane").distinct(), lookup, keys, "inner"
    )
    return _join(salted, salted_lookup, [*keys, "_lane"], how).drop("_lane")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt: str,
    *,
    sums: Mapping[str, str] | None = None,
    minima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the ``sums`` and ``minima`` of SQL expressions over all rows with the same key.

    Unlike a window over the key, this sends only one partial aggregate per salt bucket to the
    key's partition.
    """
    aggregates = {name: ("sum", expr) for name, expr in (sums or {}).items()}
    aggregates |= {name: ("min", expr) for name, expr in (minima or {}).items()}
    salted = _with_salt_bucket(rows, salt)
    partials = salted.groupBy(key, "_lane").agg(
        *aliased_exprs(
            **{name: f"{agg_fn}({expr})" for name, (agg_fn, expr) in aggregates.items()}
        )
    )
    window_exprs = (
        f"{agg_fn}({name}) OVER (PARTITION BY {key}) AS {name}"
        for name, (agg_fn, _) in aggregates.items()
    )
    join_keys = [key, "_lane"]
    return _join(
        salted, partials.selectExpr(*join_keys, *window_exprs), join_keys, "inner"
    ).drop("_lane")


def rebalance_for_write(
    rows: DataFrame,
    partition_column: str,
    salt: str,
    *,
    keys: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Distribute rows for a partitioned write, so each table partition gets a few well-sized files.

    Unlike a repartition, a rebalance coalesces small shuffle partitions and splits oversized ones.

    A rebalance may split between any two rows. With ``keys``, task boundaries are computed up front
    instead, so rows with the same table partition and keys go to one task. The task id is kept as
    `WRITER`, and a window whose keys include it needs no extra shuffle. Computing the boundaries
    counts the rows, or sums the per-partition ``size`` estimates in ``sizes``. An inaccurate
    estimate only skews the task sizes.
    """
    salt_bucket = f"pmod(xxhash64({salt}), {WRITERS_PER_FOLDER})"
    if not keys:
        rebalanced = rows.withColumn(WRITER, F.expr(salt_bucket)).hint(
            "rebalance", partition_column, WRITER
        )
        return rebalanced.drop(WRITER)

    if sizes is None:
        sizes = rows.selectExpr(partition_column, "1 AS size")
    row_range, total = _folder_spans(sizes, partition_column)
    num_writers = _writer_count(rows, total)
    local_fraction = f"({salt_bucket} + abs(hash({', '.join(keys)}) / {2**31})) / {WRITERS_PER_FOLDER}"
    global_fraction = f"coalesce({row_range}.start + {row_range}.size * {local_fraction}, 0) / {max(total, 1)}"
    writer_expr = (
        f"least(int({global_fraction} * {num_writers}), {num_writers - 1}) AS {WRITER}"
    )
    return rows.selectExpr("*", writer_expr).repartitionById(num_writers, WRITER)


def salt_bucket_count(rows: DataFrame) -> int:
    """Return the number of salt buckets needed to spread one key over all shuffle partitions."""
    return SALT_BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _folder_spans(sizes: DataFrame, partition_column: str) -> tuple[str, int]:
    """Assign consecutive row ranges to the table partitions.

    Return a SQL expression for the ``start`` and ``size`` of a row's partition, and the total size.
    """
    partition_hash = f"xxhash64({partition_column})"
    partition_sizes = sizes.groupBy(*aliased_exprs(folder=partition_hash)).agg(
        *aliased_exprs(name=f"string(min({partition_column}))", size="sum(size)")
    )
    ranges, total = [], 0
    for row in sorted(partition_sizes.collect(), key=lambda row: row.name or ""):
        ranges.append(f"{row.folder}L, struct({total}L, {row.size}L)")
        total += row.size
    range_map = f"CAST(map({', '.join(ranges)}) AS map<bigint, struct<start: bigint, size: bigint>>)"
    return f"{range_map}[{partition_hash}]", total


def _writer_count(rows: DataFrame, total: int) -> int:
    """Return the number of writer tasks for ``total`` rows.

    Use up to twice the shuffle partition count to allow for uneven salt buckets, or more if the
    row count requires it.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    default_writers = max(
        shuffle_partitions, min(2 * shuffle_partitions, UNBUFFERED_PARTITIONS)
    )
    return max(
        min(default_writers, total // FEWEST_WRITER_ROWS), total // MOST_WRITER_ROWS + 1
    )


def _is_broadcastable(lookup: DataFrame) -> bool:
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= BROADCAST_BYTES


def _keys_hash_compatible(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether equal keys must hash equally, which type mismatches or collations break."""
    key_types = rows.select(*keys).dtypes
    return key_types == lookup.select(*keys).dtypes and all(
        "collate" not in dtype for _, dtype in key_types
    )


def _with_bloom_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], words: int
) -> DataFrame:
    """Probe a Bloom filter in which each key of ``lookup`` sets a few bits of one word."""
    hash_expr = f"xxhash64({', '.join(keys)}) AS _hash"
    word_index = f"pmod(shiftright(_hash, {6 * BLOOM_FILTER_HASHES}), {words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(BLOOM_FILTER_HASHES)
    )
    by_word = lookup.selectExpr(hash_expr).groupBy(*aliased_exprs(_word=word_index))
    bloom_filter = by_word.agg(*aliased_exprs(_bits=f"bit_or({mask})"))
    probed = rows.selectExpr("*", hash_expr).join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left"
    )
    may_match = f"(({mask}) & ~coalesce(_bits, 0)) = 0 AS _may_match"
    return probed.selectExpr("*", may_match).drop("_hash", "_word", "_bits")


def _with_salt_bucket(rows: DataFrame, salt: str) -> DataFrame:
    return rows.selectExpr(
        "*", f"pmod(xxhash64({salt}), {salt_bucket_count(rows)}) AS _lane"
    )


def _join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {key_aliases[key]}" for key in keys)
    return rows.join(
        other.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())
