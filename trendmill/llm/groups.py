"""Skew-tolerant joins and pairwise tiling, for tables where one group may hold many of the rows."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs
from trendmill.operators.salted import (
    salt_bucket_count,
    bloom_filter_join,
    with_group_aggregates,
)
from trendmill.runtime import materialize, scratch_path

LOW_FOOTPRINT_SETTINGS = {
    # Shuffle files are never needed again once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker both retain the memory allocated for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
# Only the largest groups are salted. Any group past this limit has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000
ROWS_PER_SALT_BUCKET = 64
TARGET_BUCKET_BYTES = 32 * 2**20
# A row's side in a tile: the only block, or the first or second of two blocks.
ONLY, FIRST, SECOND = 0, 1, 2


@contextmanager
def frugal(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Apply `LOW_FOOTPRINT_SETTINGS` and ``overrides``, restoring the session config on exit."""
    settings = {**LOW_FOOTPRINT_SETTINGS, **(overrides or {})}
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result with Snappy. Most hold hashes, where zstd wastes memory."""
    with frugal(rows.sparkSession):
        return materialize(rows, label, "snappy")


def bucket_count(spark: SparkSession, size: int) -> int:
    """Return the bucket count for ``size`` bytes: a multiple of the core count, up to Spark's limit."""
    num_cores = spark.sparkContext.defaultParallelism
    num_buckets = num_cores * max(math.ceil(size / TARGET_BUCKET_BYTES / num_cores), 1)
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], num_buckets: int, label: str
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``keys``, so a join on them shuffles only the other side.

    A plan that ends in an aggregation or join on those keys writes one file per bucket. Spark only
    supports bucketing for tables, so the files are registered as an external table, which is
    dropped once the returned DataFrame has resolved them.
    """
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.trendmill_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(num_buckets, *keys).option(
        "path", scratch_path(spark, label)
    )
    with frugal(spark, {"spark.sql.shuffle.partitions": str(num_buckets)}):
        writer.saveAsTable(table_name, "parquet", compression="snappy")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def content_digest(value: Column) -> Column:
    """Return a 128-bit hash of a string or array column, for exact deduplication."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), value)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, salt: Column, how: str = "left", **keys: Column
) -> DataFrame:
    """Join ``lookup`` on computed keys, nesting input columns in ``row`` to avoid name collisions."""
    keyed_rows = rows.select(
        F.struct("*").alias("row"),
        salt.alias("salt"),
        *(value.alias(name) for name, value in keys.items()),
    )
    return bloom_filter_join(keyed_rows, lookup, list(keys), "salt", how)


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with most ``members`` and their salt bucket count (``lanes``), for broadcast."""
    hot_keys = key_counts.where(f"members > {ROWS_PER_SALT_BUCKET}").orderBy(
        F.desc("members"), *keys
    )
    lanes_expr = f"int(least(ceil(members / {ROWS_PER_SALT_BUCKET}), {salt_bucket_count(key_counts)})) AS lanes"
    return F.broadcast(hot_keys.limit(MAX_HOT_KEYS).selectExpr(*keys, lanes_expr))


def salted_join(
    rows: DataFrame, key_counts: DataFrame, keys: Sequence[str], salt: str
) -> DataFrame:
    """Inner join to a materialized table with one row per key and its row count in ``members``.

    Rows of hot keys are spread across salt buckets by ``salt``; other keys incur no extra cost.
    """
    keys, hot_keys = list(keys), find_hot_keys(key_counts, keys)
    salted = rows.join(hot_keys, keys, "left").selectExpr(
        *rows.columns, f"int(pmod(xxhash64({salt}), coalesce(lanes, 1))) AS lane"
    )
    replicated = key_counts.join(hot_keys, keys, "left").selectExpr(
        *key_counts.columns, "explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane"
    )
    return salted.join(replicated.drop("members"), [*keys, "lane"]).drop("lane")


def assign_tiles(
    rows: DataFrame, group_col: str, subgroup_col: str, salt: str, block_size: int
) -> DataFrame:
    """Split groups into blocks and replicate each row to the ``tile`` of each block pair it is in.

    Each pair of rows in a group is compared in exactly one tile, as determined by ``side``, and a
    tile has at most about twice ``block_size`` rows. Rows with the same non-null ``subgroup_col``
    need no comparison. A group with a single subgroup therefore has no tiles, and the blocks of a
    group's largest subgroup are paired only with the other blocks, so the cost of a huge subgroup
    is linear in its size rather than quadratic.
    """
    return replicate_to_tiles(
        assign_blocks(rows, group_col, subgroup_col, salt, block_size)
    )


def assign_blocks(
    rows: DataFrame, group_col: str, subgroup_col: str, salt: str, block_size: int
) -> DataFrame:
    """Add each row's ``block`` and number of ``tiles``: `assign_tiles` without the replication."""
    subgroups = rows.groupBy(group_col, subgroup_col).agg(
        *aliased_exprs(size="count(*)", quiet=f"count({subgroup_col})")
    )
    groups = subgroups.groupBy(group_col).agg(
        *aliased_exprs(
            members="sum(size)",
            quiet="max(quiet)",
            largest=f"max_by({subgroup_col}, quiet)",
        )
    )
    isolated_count = f"IF(quiet > {block_size}, quiet, 0)"
    layout = groups.where("members > greatest(quiet, 1)").selectExpr(
        group_col,
        "members",
        f"IF({isolated_count} > 0, largest, NULL) AS largest",
        f"ceil((members - {isolated_count}) / {block_size}) AS mixed_blocks",
        f"ceil({isolated_count} / {block_size}) AS quiet_blocks",
    )
    return salted_join(rows, stored(layout, "tiles"), [group_col], salt).selectExpr(
        *rows.columns,
        f"""IF({subgroup_col} = largest,
               mixed_blocks + pmod(hash({salt}), quiet_blocks),
               pmod(hash({salt}), mixed_blocks)) AS block""",
        f"mixed_blocks + IF({subgroup_col} = largest, 0, quiet_blocks) AS tiles",
    )


def replicate_to_tiles(
    blocked_rows: DataFrame, paired_blocks: str = "sequence(0, tiles - 1)"
) -> DataFrame:
    """Replicate each row from `assign_blocks` to one tile per ``paired_blocks`` entry (default: all)."""
    return blocked_rows.selectExpr("*", f"explode({paired_blocks}) AS met").selectExpr(
        *blocked_rows.drop("block", "tiles").columns,
        "shiftleft(least(block, met), 32) + greatest(block, met) AS tile",
        f"IF(block = met, {ONLY}, IF(block < met, {FIRST}, {SECOND})) AS side",
    )


def with_components(
    rows: DataFrame, digest_stats: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's connected component.

    ``digest_stats`` has the row count (``members``) and smallest ``id`` of each digest, plus any
    columns to pass through. ``nodes`` assigns node ids to the digests that may have links, and
    ``roots`` maps those nodes to components. ``kept`` marks one (id, digest) pair per component.
    A row with a null digest forms its own component.
    """
    node_roots = nodes.join(roots, "node", "left").selectExpr(
        "id", "digest", "coalesce(root, node) AS root"
    )
    min_exprs = {"head": "struct(id IS NULL AS unknown, id, digest)"}
    representatives = with_group_aggregates(
        node_roots, "root", "digest", minima=min_exprs
    ).select("digest", "head")
    digest_components = digest_stats.join(representatives, "digest", "left").selectExpr(
        *digest_stats.drop("id").columns,
        "coalesce(head.id, id) AS component_id",
        "coalesce(head.digest = digest, true) AS kept",
    )
    matched = salted_join(rows, stored(digest_components, "classes"), ["digest"], "id")
    singletons = rows.where("digest IS NULL").selectExpr(
        "*", "id AS component_id", "true AS kept"
    )
    return matched.withColumn(
        "kept", F.expr("kept AND id <=> component_id")
    ).unionByName(singletons, allowMissingColumns=True)
