"""Build SCD Type 2 versions with validity intervals from repeated observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trendmill.operators.ordered import with_window_columns
from trendmill.operators.ranking import SortKey


def build_scd2_versions(
    observations: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return one row per contiguous period in which a key's ``tracked_columns`` did not change.

    ``observations`` must have one row per key and time. Comparison is null-safe, and reverting to
    earlier values starts a new version. ``valid_to`` is the next version's ``valid_from``, or null.
    """
    state = f"struct({', '.join(tracked_columns)})"
    projected = observations.selectExpr(
        *keys, *tracked_columns, f"{time_column} AS valid_from"
    )
    time_order = [SortKey("valid_from")]
    changes = (
        with_window_columns(projected, keys, time_order, previous={"_earlier": state})
        .where(f"NOT (_earlier <=> {state})")
        .drop("_earlier")
    )
    return with_window_columns(
        changes,
        keys,
        time_order,
        following={"valid_to": "valid_from"},
        running={"version": "1"},
    ).selectExpr(
        *keys,
        "CAST(version AS INT) AS version",
        *tracked_columns,
        "valid_from",
        "valid_to",
    )
