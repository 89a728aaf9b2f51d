"""Replay stored rows through a streaming job in batches, for backfills or dry runs."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import DataFrame

from trendmill.feeds import Feed
from trendmill.streaming.merge import SilverMerge
from trendmill.streaming.process_log import MergeFailedError
from trendmill.streaming.views import LiveView

# The date part of a landing row's created_at string.
CREATION_DAY = "left(created_at, 10)"


def replay_landing(
    merge: SilverMerge, landing_df: DataFrame, batch_expr: str = CREATION_DAY
) -> None:
    """Stream rows through a merge, one batch per ``batch_expr`` value, until all are merged.

    The first batch is appended before the stream starts. The rest are appended without waiting
    for the merge to catch up.
    """
    commits = merge.landing.append_in_turn(landing_df, batch_expr)
    next(commits, None)
    query = merge.start(interval="0 seconds")
    try:
        list(commits)
        while query.isActive and merge.has_data():
            # This returns early if the query's current poll began before the last append.
            query.processAllAvailable()
    finally:
        query.stop()
    if merge.has_data():
        raise query.exception() or MergeFailedError(
            f"{merge.name} was stopped before the end"
        )


def replay_bronze(
    view: LiveView, dfs_by_feed: Mapping[Feed, DataFrame], batch_expr: str
) -> None:
    """Append each feed's rows to bronze in batches, resuming the view from its checkpoint each time."""
    commit_iterators = (
        view.warehouse.bronze(feed).append_in_turn(dfs_by_feed[feed], batch_expr)
        for feed in dfs_by_feed
    )
    for _ in zip_longest(*commit_iterators):
        view.catch_up()
