"""Schema enforcement: type casts, defaults, required columns and identity values.

Parquet tables accept ``NOT NULL`` without enforcing it and have no identity columns, so both are
implemented as expressions in the write's query plan.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from trendmill.functions.text import quoted_name
from trendmill.functions.times import timestamp_literal
from trendmill.storage.specs import NOW, TIME, ColumnSpec, TableSpec

_RECORD_TYPES = {"string": pa.string(), "bigint": pa.int64(), TIME: pa.timestamp("us")}


def conform_to_spec(
    df: DataFrame, spec: TableSpec, now: datetime, check: bool = True
) -> DataFrame:
    """Select and cast the spec's columns in order, using defaults for any missing from ``df``.

    If ``check`` is true, a null in a required column fails the job that evaluates the result.
    """
    input_columns = set(df.columns)

    def build_column_expr(column: ColumnSpec) -> str:
        name = quoted_name(column.name)
        default = timestamp_literal(now) if column.default == NOW else column.default
        expr = f"CAST({name if column.name in input_columns else default} AS {column.data_type})"
        if check and column.required:
            expr = f"coalesce({expr}, raise_error('{spec.name}.{column.name} must not be null'))"
        return f"{expr} AS {name}"

    return df.selectExpr(*map(build_column_expr, spec.columns))


def with_ids(df: DataFrame, id_column: str, last_id: int) -> DataFrame:
    """Fill in missing IDs, increasing in row order. As in a database sequence, gaps may occur."""
    existing_id_expr = "NULL"
    if id_column in df.columns:
        existing_id_expr = id_column
        last_id = df.selectExpr(f"greatest(max({id_column}), {last_id}L)").first()[0]
    other_columns = (quoted_name(name) for name in df.columns if name != id_column)
    id_expr = (
        f"coalesce({existing_id_expr}, {last_id}L + 1 + monotonically_increasing_id())"
    )
    return df.selectExpr(f"{id_expr} AS {id_column}", *other_columns)


def assign_record_ids(
    records: Sequence[Mapping], id_column: str, last_id: int
) -> tuple[list[Mapping], int]:
    """Fill in IDs for in-memory records, like `with_ids`; return them and the highest ID in use."""
    existing_ids = (
        record[id_column] for record in records if record.get(id_column) is not None
    )
    id_sequence = itertools.count(max([last_id, *existing_ids]) + 1)
    records_with_ids = [
        (
            {**record, id_column: next(id_sequence)}
            if record.get(id_column) is None
            else record
        )
        for record in records
    ]
    return records_with_ids, next(id_sequence) - 1


def to_parquet_bytes(records: Sequence[Mapping], spec: TableSpec) -> bytes:
    """Serialize a small batch of metadata records to Parquet using the table's schema."""
    schema = pa.schema(
        (column.name, _RECORD_TYPES[column.data_type]) for column in spec.columns
    )
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(records, schema), buffer)
    return buffer.getvalue()
