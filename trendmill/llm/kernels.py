"""Helpers for running numeric kernels over a text column in size-bounded slices of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendmill.llm.words import bounds_from_sizes, run_start_mask

# Maximum text per kernel call, unless a single text is longer. Kernel arrays are many times larger.
SLICE_BYTES = 2**18
MAX_SLICE_ROWS = 1024
# A task aggregates its buffered counts at this many entries, and flushes if at least half remain.
HELD_COUNTS = 2**20


def sanitize_text(column: str) -> Column:
    """Prepare a column as kernel input: map null to an empty string and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def passthrough_columns(
    rows: DataFrame, replaced: Sequence[str], within: str = ""
) -> list[Column]:
    """Return the columns of ``rows`` not in ``replaced``, or those fields of the struct ``within``."""
    names = [name for name in rows.columns if name.lower() not in replaced]
    if within:
        return [F.col(within)[name].alias(name) for name in names]
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def with_kernel_columns(
    rows: DataFrame, text: str, kernel: Callable[[pa.Array], Sequence], result_ddl: str
) -> DataFrame:
    """Add the columns declared in ``result_ddl``, for which ``kernel`` returns one value per text."""
    schema = arrow_schema(result_ddl)

    def apply_kernel(texts):
        batches = [
            to_batch(kernel(texts[row_slice]), schema)
            for row_slice in _iter_slices(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result_struct = F.arrow_udf(apply_kernel, result_ddl)(sanitize_text(text))
    # The generator blocks filter pushdown, which would otherwise run the kernel a second time.
    return rows.select(
        *passthrough_columns(rows, schema.names), F.inline(F.array(result_struct))
    )


def expand(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], Sequence], result_ddl: str
) -> DataFrame:
    """Flat-map rows that have a ``text`` column through ``kernel``, which returns output columns."""
    schema = arrow_schema(result_ddl)

    def apply_kernel(batches):
        return (to_batch(kernel(batch), schema) for batch in slice_batches(batches))

    return rows.mapInArrow(apply_kernel, result_ddl)


def count_keys(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Aggregate the integer keys and counts returned by ``kernel`` into ``(key, total)`` rows."""

    def aggregate_partition(batches):
        buffer, n_buffered = [], 0
        for batch in slice_batches(batches):
            buffer.append(kernel(batch))
            n_buffered += len(buffer[-1][0])
            if n_buffered >= HELD_COUNTS:
                buffer = [_sum_by_key(buffer)]
                n_buffered = len(buffer[0][0])
                if 2 * n_buffered >= HELD_COUNTS:
                    yield pa.record_batch(list(buffer.pop()), ["key", "total"])
                    n_buffered = 0
        if buffer:
            yield pa.record_batch(list(_sum_by_key(buffer)), ["key", "total"])

    partial_counts = rows.mapInArrow(aggregate_partition, "key long, total long")
    return partial_counts.groupBy("key").agg(F.sum("total").alias("total"))


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, which holds strings or lists of hashes."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_slices(batch["text"])
    )


def _sum_by_key(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (
        np.concatenate(arrays).astype(np.int64)
        for arrays in zip(*partial_counts, strict=True)
    )
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    sizes = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = bounds_from_sizes(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop
