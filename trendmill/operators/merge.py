"""Deduplication, upsert and change detection logic for merging into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators.ranking import SortKey, window_clause, precedes
from trendmill.operators.screen import IS_VALID_ITEM

# All regions in a run share a timestamp, so ties are common. A null timestamp sorts as newest.
LATEST_FIRST = (
    SortKey("ingestion_time", descending=True, nulls_first=True),
    SortKey("region"),
    SortKey("ingestion_id", descending=True),
    SortKey("position"),
    SortKey("search_etag"),
)
# Orders both stored and incoming rows, so a row without a timestamp never replaces one that has one.
# A stored row with a null position takes precedence when all other sort keys tie.
LATEST_FIRST_NULLS_LAST = (
    SortKey("ingestion_time", descending=True),
    SortKey("region"),
    SortKey("ingestion_id", descending=True),
    SortKey("search_etag"),
    SortKey("position", nulls_first=True),
)


def deduplicate_valid_items(
    validated_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey] = LATEST_FIRST,
) -> DataFrame:
    """Deduplicate valid items by key, keeping the first in ``order``.

    Null keys form one group. Rows that are not valid items are all retained, so one pass over the
    payloads serves silver, the quarantine and the counts. Their window is also partitioned by the
    sort columns, so they all get rank 1. Spark applies the rank limit before the shuffle too, so
    each task shuffles only one valid item per key, even for skewed keys.
    """
    passthrough_key = f"struct(spark_partition_id(), {', '.join(sort_key.column for sort_key in order)})"
    rank_expr = f"rank() {window_clause([*keys, '_place'], [*order, SortKey('_row')])}"
    return (
        validated_df.selectExpr(
            "*",
            f"IF({IS_VALID_ITEM}, NULL, {passthrough_key}) AS _place",
            f"IF({IS_VALID_ITEM}, monotonically_increasing_id(), NULL) AS _row",
        )
        .selectExpr("* EXCEPT (_place, _row)", f"{rank_expr} AS _rank")
        .where("_rank = 1")
        .drop("_rank")
    )


def join_stored(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join incoming rows (aliased ``new``) to stored rows (aliased ``old``) on ``keys``.

    ``old._stored`` is null for unmatched rows. Null keys never match.

    A semi join first filters the stored table to the incoming keys, which Spark broadcasts if there
    are few, so a small batch does not shuffle a large table. This reads ``incoming_df`` twice, so
    materialize it first.
    """
    join_condition = " AND ".join(f"new.{column} = old.{column}" for column in keys)
    matched_df = stored_df.join(incoming_df, list(keys), "semi").selectExpr(
        "*", "true AS _stored"
    )
    return incoming_df.alias("new").join(
        matched_df.alias("old"), F.expr(join_condition), "left"
    )


def compute_upserts(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    old_columns: Sequence[str] = (),
) -> DataFrame:
    """Return incoming rows that are new or precede the matching stored row in ``order``.

    ``is_update`` distinguishes updates from inserts. The previous values of ``old_columns`` are
    included as ``old_NAME``. Only those, the keys and the sort columns are read from the stored table.
    """
    joined_df = join_stored(incoming_df, stored_df, keys)
    old_value_exprs = (f"old.{name} AS old_{name}" for name in old_columns)
    return joined_df.where(
        f"old._stored IS NULL OR {precedes(order, 'new', 'old')}"
    ).selectExpr("new.*", *old_value_exprs, "old._stored IS NOT NULL AS is_update")


def changed_columns(columns: Sequence[str]) -> str:
    """Return SQL for the sorted, comma-separated names of the columns that differ in a `join_stored` row."""
    diff_exprs = (
        f"IF(new.{column} <=> old.{column}, NULL, '{column}')"
        for column in sorted(columns)
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"
