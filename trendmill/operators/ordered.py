"""Skew-tolerant window functions: lag, lead, running sums and ranks.

A standard window sends each key, or the whole table if there is no key, to a single task. Here
the rows are range-partitioned into chunks of similar size, and the window runs within each chunk.
At most four boundary rows per chunk are then used to compute the values carried between chunks,
and that small table is broadcast-joined back without another shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs
from trendmill.operators.ranking import SortKey, window_clause
from trendmill.operators.salted import salted_join
from trendmill.runtime import materialize

RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``.

    Each mapping pairs an output column name with a SQL expression and computes its lag
    (``previous``), lead (``following``), cumulative sum including the current row (``running``) or
    total per key (``totals``). Summed values must not be null, and ``order`` should leave no ties.
    """
    previous, following, running, totals = (
        dict(exprs or {}) for exprs in (previous, following, running, totals)
    )
    chunk_window, running_window, total_window = (
        window_clause([*keys, "_chunk"], order, frame)
        for frame in ("", RUNNING_FRAME, UNBOUNDED_FRAME)
    )
    num_chunks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = rows.repartitionByRange(
        *keys, *(sort_key.sort_column() for sort_key in order)
    )
    chunked_df = partitioned_df.selectExpr("*", "spark_partition_id() AS _chunk")
    windowed_df = chunked_df.repartitionById(num_chunks, "_chunk").selectExpr(
        "*",
        f"lag(false, 1, true) {chunk_window} AS _first",
        f"lead(false, 1, true) {chunk_window} AS _last",
        *(f"lag({expr}) {chunk_window} AS {name}" for name, expr in previous.items()),
        *(f"lead({expr}) {chunk_window} AS {name}" for name, expr in following.items()),
        *(f"sum({expr}) {running_window} AS {name}" for name, expr in running.items()),
        *(f"sum({expr}) {total_window} AS {name}" for name, expr in totals.items()),
    )
    # Materialize so both sides of the join below see the same chunk assignments.
    windowed_df = materialize(windowed_df, "chunks").withColumn(
        "_key", F.struct(F.lit(0), *keys)
    )

    def cross_chunk_window(frame: str = "") -> str:
        return window_clause(["_key"], [SortKey("_chunk"), SortKey("_last")], frame)

    chunk_sums = {name: f"sum(IF(_last, {name}, 0))" for name in running | totals}
    carry_exprs = {
        **{
            name: f"IF(_first, lag({expr}) {cross_chunk_window()}, NULL)"
            for name, expr in previous.items()
        },
        **{
            name: f"IF(_last, lead({expr}) {cross_chunk_window()}, NULL)"
            for name, expr in following.items()
        },
        **{
            name: f"{chunk_sums[name]} {cross_chunk_window(PRECEDING_FRAME)}"
            for name in running
        },
        **{
            name: f"{chunk_sums[name]} {cross_chunk_window(UNBOUNDED_FRAME)}"
            for name in totals
        },
    }
    carry_df = (
        _chunk_boundary_rows(windowed_df)
        .select("_key", "_chunk", *aliased_exprs(**carry_exprs))
        .groupBy("_key", "_chunk")
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(f"_carried_{name}")
                for name in carry_exprs
            )
        )
    )
    return windowed_df.join(
        F.broadcast(carry_df), ["_key", "_chunk"], "left"
    ).selectExpr(
        *rows.columns,
        *(f"IF(_first, _carried_{name}, {name}) AS {name}" for name in previous),
        *(f"IF(_last, _carried_{name}, {name}) AS {name}" for name in following),
        *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in running),
        *(f"coalesce(_carried_{name}, {name}) AS {name}" for name in totals),
    )


def _chunk_boundary_rows(windowed_df: DataFrame) -> DataFrame:
    """Return the first and last rows of each chunk's min and max key, the only keys that can span chunks."""
    boundary_sql = ", ".join(
        f"{agg_func}(_row, _key) FILTER (WHERE {flag_col})"
        for agg_func in ("min_by", "max_by")
        for flag_col in ("_first", "_last")
    )
    boundary_df = windowed_df.where("_first OR _last").selectExpr(
        "*", "struct(*) AS _row"
    )
    return (
        boundary_df.groupBy("_chunk")
        .agg(*aliased_exprs(ends=f"array({boundary_sql})"))
        .selectExpr("inline(array_distinct(ends))")
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], sort_key: SortKey, name: str, salt: str
) -> DataFrame:
    """Add each row's 1-based rank within its key. Ties share a rank and leave gaps, as in SQL ``rank()``.

    Ties are aggregated before sorting, so a very common value costs one row. ``salt`` distinguishes
    tied rows to spread them across tasks when the ranks are joined back.
    """
    group_keys = [*keys, sort_key.column]
    tie_counts_df = rows.groupBy(*group_keys).agg(*aliased_exprs(_tied="count(*)"))
    cumulative_df = with_window_columns(
        tie_counts_df, keys, [sort_key], running={"_reached": "_tied"}
    )
    ranks_df = cumulative_df.selectExpr(*group_keys, f"_reached - _tied + 1 AS {name}")
    return salted_join(rows, ranks_df, group_keys, salt)
