"""Validate payloads and items to separate mergeable items from rejected records.

Most items are superseded by a later one with the same id, and extracting a field from a parsed item
costs about as much as parsing it. Validation therefore reads only the key and the fields that can
be invalid. The full item is retained so `to_silver_rows` can extract the other fields from just
the rows that are still needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.feeds import Feed
from trendmill.functions.documents import get_json_field
from trendmill.operators.flatten import (
    DOCUMENT,
    ITEM_FIELDS,
    invalid_value_text,
    with_pushdown_barrier,
    item_schema,
    cast_field,
    with_parsed_document,
    with_repaired_json,
)

# Predicates on the output of `validate_items`.
IS_ITEM = "position IS NOT NULL"
IS_VALID_ITEM = f"{IS_ITEM} AND NOT set_aside"
REJECTION_COLUMNS = ("feed", "reason", "column_name", "bad_value", "raw_record")


def validate_items(
    payloads: DataFrame,
    feed: Feed,
    extra_columns: Sequence[str] = (),
    *,
    required: Sequence[str] = (),
    repair: bool = False,
) -> DataFrame:
    """Return one row per item, with a 1-based ``position``, plus one per payload with no position.

    ``set_aside`` flags unreadable payloads, and items that have an invalid value or a null in a
    ``required`` column. With ``repair``, Python literal text counts as readable.
    """
    documents = with_parsed_document(payloads)
    if repair:
        documents = with_parsed_document(
            with_repaired_json(documents), "repaired_json", "_repaired"
        )
        documents = documents.withColumn(DOCUMENT, F.coalesce(DOCUMENT, "_repaired"))

    fields = [
        field
        for field in feed.fields
        if not field.in_item or field.can_be_bad or field.name in (feed.key, *required)
    ]
    bad_values = {
        f"_bad_{field.name}": invalid_value_text(field)
        for field in fields
        if field.can_be_bad
    }
    reject_conditions = [f"{name} IS NOT NULL" for name in bad_values]
    reject_conditions += [f"{name} IS NULL" for name in required]
    response_exprs = (cast_field(field) for field in fields if field.in_response)
    unreadable = f"IF({DOCUMENT} IS NULL, coalesce(raw_json, ''), NULL)"
    items = get_json_field(DOCUMENT, "items", "array<variant>")
    # Prepend a null so that index 0 becomes the payload-level row.
    padded_items = f"coalesce(array_prepend({items}, NULL), array(NULL))"
    is_rejected = (
        f"IF({IS_ITEM}, {' OR '.join(reject_conditions)}, _unreadable IS NOT NULL)"
    )
    return (
        documents.selectExpr("*", *response_exprs, f"{unreadable} AS _unreadable")
        .selectExpr("*", f"posexplode({padded_items}) AS (_slot, _item)")
        .selectExpr("*", f"try_cast(_item AS {item_schema(fields)}) AS {ITEM_FIELDS}")
        .selectExpr("*", *(cast_field(field) for field in fields if field.in_item))
        .selectExpr(
            *extra_columns,
            "nullif(_slot, 0) AS position",
            *(field.name for field in fields),
            *(f"{expr} AS {name}" for name, expr in bad_values.items()),
            "_unreadable",
            "_item",
        )
        .selectExpr("*", f"{with_pushdown_barrier(is_rejected)} AS set_aside")
    )


def to_silver_rows(validated: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Project validated rows to ``position``, all silver columns and ``extra_columns``."""
    missing_fields = [
        replace(field, kind="string")
        for field in feed.fields
        if field.name not in validated.columns
    ]
    field_exprs = {field.name: cast_field(field) for field in missing_fields}
    return validated.selectExpr(
        "*", f"try_cast(_item AS {item_schema(missing_fields)}) AS {ITEM_FIELDS}"
    ).selectExpr(
        "position",
        *(field_exprs.get(name, name) for name in feed.columns),
        *extra_columns,
    )


def with_rejection_details(validated: DataFrame, feed: Feed) -> DataFrame:
    """Add the `REJECTION_COLUMNS` that explain each rejection, with one row per invalid value.

    ``raw_record`` is the unreadable payload, or the item as compact JSON in which numbers keep
    their value but not their formatting. Rows that are not rejected have a null reason.
    """
    checked_columns = (field.name for field in feed.fields if field.can_be_bad)
    map_entries = ", ".join(f"'{name}', _bad_{name}" for name in checked_columns)
    bad_values = f"map_filter(map({map_entries}), (name, value) -> value IS NOT NULL)"
    return validated.selectExpr(
        "*",
        f"explode_outer(IF(set_aside AND {IS_ITEM}, {bad_values}, NULL)) AS (column_name, bad_value)",
    ).selectExpr(
        "*",
        f"'{feed.name}' AS feed",
        f"""CASE
            WHEN NOT set_aside THEN NULL
            WHEN bad_value IS NOT NULL THEN 'bad_value'
            WHEN {IS_ITEM} THEN 'missing_key'
            ELSE 'unreadable_payload'
        END AS reason""",
        "IF(set_aside, coalesce(_unreadable, to_json(_item)), NULL) AS raw_record",
    )


def rejected_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return only the rejected rows, with the columns from `with_rejection_details`."""
    return with_rejection_details(validated.where("set_aside"), feed)
