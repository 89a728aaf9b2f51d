"""Inspect the rows pending a merge without consuming them."""

from pyspark.sql import DataFrame

from trendmill.operators.ranking import SortKey
from trendmill.streaming.merge import SilverMerge


def backlog(merge: SilverMerge) -> DataFrame:
    """Return a one-row summary of the pending landing rows: their count and creation time range."""
    return merge.pending().selectExpr(
        f"'{merge.feed.name}' AS feed",
        "count(*) > 0 AS has_data",
        "count(*) AS pending_rows",
        "min(created_at) AS oldest_created",
        "max(created_at) AS newest_created",
    )


def preview(merge: SilverMerge, count: int = 10) -> DataFrame:
    """Return the ``count`` oldest pending rows. Other columns break ties, with the payload last."""
    pending = merge.pending()
    tiebreakers = [
        name for name in pending.columns if name not in ("created_at", "raw_json")
    ]
    sort_columns = (
        SortKey(name).sort_column() for name in ("created_at", *tiebreakers, "raw_json")
    )
    return pending.orderBy(*sort_columns).limit(count)
