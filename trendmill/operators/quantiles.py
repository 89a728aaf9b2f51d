"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
counts each value, computes cumulative counts with a chunked running sum, and keeps only the two
values adjacent to each quantile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from trendmill.functions.aggregates import aliased_exprs
from trendmill.operators.ordered import with_window_columns
from trendmill.operators.ranking import SortKey


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    weight: str = "1",
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per key, with a column for each entry in ``quantiles`` and ``sums``.

    For n sorted values, quantile q is the value at index q(n-1), interpolated linearly. Each row
    counts ``weight`` times, and null values are skipped. ``sums`` are expressions to sum over all
    rows of the key, which saves the caller a second pass.
    """
    sums = sums or {}
    value_counts_df = df.groupBy(*keys, value_col).agg(
        *aliased_exprs(_count=f"sum(IF({value_col} IS NULL, 0, {weight}))"),
        *aliased_exprs(**{name: f"try_sum({expr})" for name, expr in sums.items()}),
    )
    cumulative_df = with_window_columns(
        value_counts_df,
        keys,
        [SortKey(value_col)],
        running={"_reached": "_count"},
        totals={"_values": "_count"},
    )

    def build_quantile_expr(quantile: float) -> str:
        index = f"({quantile}D * (_values - 1))"
        lower = f"min(IF(_reached > floor({index}), {value_col}, NULL))"
        upper = f"min(IF(_reached > ceil({index}), {value_col}, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({index} - floor({index}))"

    return cumulative_df.groupBy(*keys).agg(
        *aliased_exprs(**{name: f"try_sum({name})" for name in sums}),
        *aliased_exprs(
            **{
                name: build_quantile_expr(quantile)
                for name, quantile in quantiles.items()
            }
        ),
    )
