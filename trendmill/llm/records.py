"""Group very large numbers of small records by key, such as one record per n-gram.

Shuffling these records as rows would cost far more than computing them. Instead, each task packs
them into one array per hash bucket, Spark shuffles the arrays, and each bucket is sorted locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trendmill.llm.groups import MAX_HOT_KEYS, frugal
from trendmill.llm.kernels import arrow_schema, count_keys, slice_batches, to_batch
from trendmill.llm.words import (
    bounds_from_sizes,
    find_sorted,
    mix64,
    run_start_mask,
    unique_counts,
)

PACKED_SCHEMA = "bucket int, records binary"
BUCKET_BYTES = 8 * 2**20
BUFFER_BYTES = 8 * 2**20
# Fraction of rows sampled to detect hot keys. It only decides which keys to salt, not the result.
PROBE_SHARE = 0.02


class Bucket(NamedTuple):
    """Records sorted by ``key``. ``split`` flags those whose key is salted across buckets."""

    records: np.ndarray
    split: np.ndarray

    def has_other_owners(self) -> np.ndarray:
        """Flag records whose key also has another ``owner``. Salted keys are assumed to."""
        run_starts = np.flatnonzero(run_start_mask(self.records["key"]))
        owners = self.records["owner"]
        is_shared = np.minimum.reduceat(owners, run_starts) != np.maximum.reduceat(
            owners, run_starts
        )
        return (
            np.repeat(is_shared, np.diff(run_starts, append=len(owners))) | self.split
        )


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records of dtype ``layout`` into buckets by ``key``, a 64-bit hash.

    The ``hot`` keys are salted with the ``owner`` hash, spreading their records over all buckets.
    """

    layout: np.dtype
    buckets: int
    hot: Sequence[int] = ()

    @classmethod
    def sized(
        cls, spark: SparkSession, dtype: np.dtype, expected_records: float
    ) -> Exchange:
        """Create an exchange whose bucket count scales with the data to bound the bucket size."""
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        required_buckets = math.ceil(expected_records * dtype.itemsize / BUCKET_BYTES)
        return cls(dtype, max(required_buckets, shuffle_partitions))

    def pack(self, records: np.ndarray) -> tuple:
        """Serialize the records by bucket and return the `PACKED_SCHEMA` columns."""
        keys = records["key"]
        if len(self.hot):
            keys = keys ^ np.where(
                find_sorted(self.hot, keys) >= 0, records["owner"], 0
            )
        bucket_ids = (mix64(keys.view(np.uint64)) % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        )
        packed = records.take(np.argsort(bucket_ids, kind="stable"))
        unique_ids, sizes = unique_counts(bucket_ids)
        return unique_ids, [
            packed[start:end].tobytes()
            for start, end in pairwise(bounds_from_sizes(sizes))
        ]

    def receive(
        self,
        packed_df: DataFrame,
        bucket_fn: Callable[[Bucket], Sequence],
        output_schema: str,
    ) -> DataFrame:
        """Apply ``bucket_fn`` to each bucket and return the results with ``output_schema``."""
        schema = arrow_schema(output_schema)

        def process_bucket(table):
            records = np.frombuffer(b"".join(table["records"].to_pylist()), self.layout)
            records = records.take(np.argsort(records["key"]))
            columns = bucket_fn(
                Bucket(records, find_sorted(self.hot, records["key"]) >= 0)
            )
            return pa.Table.from_batches([to_batch(columns, schema)])

        return packed_df.groupBy("bucket").applyInArrow(process_bucket, output_schema)


def process_by_bucket(
    rows: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    expected_records: float,
    bucket_fn: Callable[[Bucket], Sequence],
    output_schema: str,
) -> DataFrame:
    """Shuffle the records from ``map_fn``, salting hot keys, and apply ``bucket_fn`` per bucket."""
    exchange = Exchange.sized(rows.sparkSession, dtype, expected_records)
    exchange, schema = replace(
        exchange, hot=_find_hot_keys(rows, map_fn)
    ), arrow_schema(PACKED_SCHEMA)

    def pack_batches(batches):
        for records in _coalesce_arrays(map(map_fn, slice_batches(batches))):
            yield to_batch(exchange.pack(records), schema)

    return exchange.receive(
        rows.mapInArrow(pack_batches, PACKED_SCHEMA), bucket_fn, output_schema
    )


def _find_hot_keys(
    rows: DataFrame, map_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    counts = count_keys(
        rows.sample(PROBE_SHARE, seed=0),
        lambda batch: unique_counts(map_fn(batch)["key"]),
    )
    top_keys = (
        counts.where("total > 2").orderBy("total", ascending=False).limit(MAX_HOT_KEYS)
    )
    with frugal(rows.sparkSession):
        return np.sort(top_keys.toArrow()["key"].to_numpy())


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)
