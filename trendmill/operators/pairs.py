"""Co-occurrence pairs from per-row sets, for reports that output a table of pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trendmill.functions.aggregates import aliased_exprs

TILE_WIDTH = 64


def member_pairs(
    sets_df: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Explode the sorted ``members`` array into ``(keys, low, high, weight)`` rows with ``low < high``.

    A pair's weights sum to the total weight of the sets containing both members. To avoid a
    self-join, each set is split into tiles of at most `TILE_WIDTH` by `TILE_WIDTH` members, and
    identical tiles are aggregated before being exploded. A repeated set is therefore exploded only
    once, and the tiles of a very large set are spread across many tasks.
    """
    size_expr = "array_size(members)"
    tiles_df = (
        sets_df.where(f"{size_expr} > 1")
        .selectExpr("*", f"explode(sequence(1, {size_expr}, {TILE_WIDTH})) AS _row")
        .selectExpr(
            "*", f"explode(sequence(_row, {size_expr}, {TILE_WIDTH})) AS _column"
        )
        .groupBy(
            *keys,
            *aliased_exprs(
                lows=f"slice(members, _row, {TILE_WIDTH})",
                highs=f"IF(_row = _column, NULL, slice(members, _column, {TILE_WIDTH}))",
            ),
        )
        .agg(*aliased_exprs(weight=f"sum({weight})"))
    )
    return (
        tiles_df.selectExpr("*", "explode(lows) AS low")
        .selectExpr(*keys, "low", "explode(coalesce(highs, lows)) AS high", "weight")
        .where("low < high")
    )
