"""Flatten raw JSON responses into one typed row per item.

Each payload is parsed once, and only the requested fields are extracted. None of these
transformations require a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.feeds import ITEM_PREFIX, Feed, Field
from trendmill.functions import casts
from trendmill.functions.documents import (
    is_object,
    is_single_value,
    get_json_field,
    parse_with_end_marker,
)
from trendmill.functions.literals import repaired_json

# Internal columns for the parsed payload and the struct of an item's fields before casting.
DOCUMENT = "_document"
ITEM_FIELDS = "_fields"

_CONVERSIONS = {
    "bigint": casts.json_integer,
    "boolean": casts.boolean,
    "timestamp_ntz": casts.utc_time,
}


def with_pushdown_barrier(expr: str) -> str:
    """Wrap an expression to block predicate pushdown, so downstream filters do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projection's expressions,
    regardless of their cost. It cannot do so with the output of a generator.
    """
    return f"explode(array({expr}))"


def with_parsed_document(
    df: DataFrame, json_col: str = "raw_json", output_col: str = DOCUMENT
) -> DataFrame:
    """Add the parsed payload, or null if it is not a single well-formed object with unique keys."""
    document_expr = (
        f"IF({is_single_value('_framed')} AND {is_object('_framed')}, _framed, NULL)"
    )
    return df.selectExpr(
        "*", f"{parse_with_end_marker(json_col)} AS _framed"
    ).selectExpr(
        "* EXCEPT (_framed)", f"{with_pushdown_barrier(document_expr)} AS {output_col}"
    )


def with_repaired_json(documents_df: DataFrame) -> DataFrame:
    """Add ``repaired_json`` for malformed payloads that are Python literals.

    Only the malformed payloads are sent to Python.
    """
    malformed_json = F.expr(f"IF({DOCUMENT} IS NULL, raw_json, NULL)")
    return documents_df.withColumn("repaired_json", repaired_json(malformed_json))


def explode_typed_items(
    envelopes_df: DataFrame,
    feed: Feed,
    columns: Iterable[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per item with ``passthrough_cols``, a 1-based ``position`` and the typed ``columns``.

    Invalid values become null. JSON subtrees remain variants until `serialize_subtrees`, because
    serializing them costs more than parsing and many rows never need it.
    """
    fields = feed.fields_named(columns)
    items_expr = get_json_field(DOCUMENT, "items", f"array<{item_schema(fields)}>")
    return (
        with_parsed_document(envelopes_df)
        .selectExpr("*", *(cast_field(field) for field in fields if field.in_response))
        .selectExpr(
            "*",
            f"posexplode(coalesce({items_expr}, array())) AS (_index, {ITEM_FIELDS})",
        )
        .selectExpr(
            *passthrough_cols,
            "_index + 1 AS position",
            *(cast_field(field) if field.in_item else field.name for field in fields),
        )
    )


def serialize_subtrees(items_df: DataFrame) -> DataFrame:
    """Serialize the variant columns of typed items to strings for storage in silver."""
    variant_cols = [
        name for name, data_type in items_df.dtypes if data_type == "variant"
    ]
    if not variant_cols:
        return items_df
    return items_df.withColumns(
        {name: F.expr(f"CAST({name} AS STRING)") for name in variant_cols}
    )


def item_schema(fields: Iterable[Field]) -> str:
    """Build the struct type of `ITEM_FIELDS` from the item-level entries of ``fields``."""
    tree: dict = {}
    for field in fields:
        if field.in_item:
            *parents, leaf = field.path.removeprefix(ITEM_PREFIX).split(".")
            branch = tree
            for parent in parents:
                branch = branch.setdefault(parent, {})
            branch[leaf] = _raw_type(field)

    def to_ddl(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        fields_ddl = ", ".join(f"{key}: {to_ddl(child)}" for key, child in node.items())
        return f"struct<{fields_ddl}>"

    return to_ddl(tree)


def cast_field(field: Field) -> str:
    """Return SQL that casts the field to its target type and aliases it to its column name."""
    convert = _CONVERSIONS.get(field.kind)
    return f"{convert(_extract_raw_field(field)) if convert else _extract_raw_field(field)} AS {field.name}"


def invalid_value_text(field: Field) -> str:
    """Return SQL for the raw value as text if its cast failed, else null. Requires the `cast_field` column."""
    text_expr = (
        casts.non_integer_text(_extract_raw_field(field))
        if field.kind == "bigint"
        else _extract_raw_field(field)
    )
    return f"IF({field.name} IS NULL, {text_expr}, NULL)"


def _extract_raw_field(field: Field) -> str:
    if field.in_item:
        return f"{ITEM_FIELDS}.{field.path.removeprefix(ITEM_PREFIX)}"
    return get_json_field(DOCUMENT, field.path, _raw_type(field))


def _raw_type(field: Field) -> str:
    return "variant" if field.kind in ("json", "bigint") else "string"
