"""Sort order definitions and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    """A sort column and its direction. Nulls sort last in both directions by default."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    def sql(self) -> str:
        direction = "DESC" if self.descending else "ASC"
        return (
            f"{self.column} {direction} NULLS {'FIRST' if self.nulls_first else 'LAST'}"
        )

    def sort_column(self) -> Column:
        if self.descending:
            return (F.desc_nulls_first if self.nulls_first else F.desc_nulls_last)(
                self.column
            )
        return (F.asc_nulls_first if self.nulls_first else F.asc_nulls_last)(
            self.column
        )


def window_clause(
    keys: Sequence[str], order: Sequence[SortKey], frame: str = ""
) -> str:
    """Build a SQL window clause partitioned by ``keys`` and sorted by ``order``."""
    order_by_sql = ", ".join(sort_key.sql() for sort_key in order)
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by_sql} {frame})"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1. Null keys form one group.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle, so each input task
    shuffles at most ``limit`` rows per key, regardless of skew.
    """
    ranked_df = df.selectExpr(
        "*", f"row_number() {window_clause(keys, order)} AS {rank_col}"
    )
    return ranked_df.where(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[SortKey]
) -> DataFrame:
    """Return the first row per key according to ``order``, with all its columns."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def precedes(order: Sequence[SortKey], left_alias: str, right_alias: str) -> str:
    """Build a SQL predicate for whether row ``left_alias`` sorts strictly before row ``right_alias``."""
    when_clauses = []
    for sort_key in order:
        left_col = f"{left_alias}.{sort_key.column}"
        right_col = f"{right_alias}.{sort_key.column}"
        value_check = f"{left_col} {'>' if sort_key.descending else '<'} {right_col}"
        null_check = f"{left_col if sort_key.nulls_first else right_col} IS NULL"
        when_clauses.append(
            f"WHEN NOT ({left_col} <=> {right_col}) THEN coalesce({value_check}, {null_check})"
        )
    return f"CASE {' '.join(when_clauses)} ELSE false END"
